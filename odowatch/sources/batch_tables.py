"""Parquet tables that commit each numbered batch exactly once, even if a job is interrupted.

Each write goes to a new folder under ``<folder>/data`` and becomes visible only when a new
`TableVersion` references it, so readers never see a partial batch. A table supports one writer at
a time, and batch numbers must increase.

A job deletes the superseded folders it wrote after a one-batch delay, giving readers time to
finish. Folders from earlier runs remain until the table's owner deletes the paths listed by
`find_unused_folders`.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from odowatch.sources import files
from odowatch.sources.stored import create_empty_df
from odowatch.workspace import scratch_tables

# Days are handled as Spark-formatted strings because Python cannot represent year 0 or 10000.
NO_DAY = "none"
ROWS_PER_FILE = 250_000
# Once a tier has this many writes, they are compacted into one in the next tier, up to LAST_TIER.
WRITES_PER_TIER = 16
LAST_TIER = 2


class WriteEntry(NamedTuple):
    """Manifest entry for a data folder: its active day partitions and latest batch number."""

    days: list[str]
    batch_no: int
    tier: int = 0
    is_whole: bool = True


class TableVersion(NamedTuple):
    """Table manifest: writes keyed by folder, the latest batch number, and that batch's ``note``.

    Versions alternate between two files, so an interruption can corrupt only the uncommitted one.
    """

    number: int
    batch_no: int
    note: str | None
    writes: dict[str, WriteEntry]

    def days(self) -> set[str]:
        """Return the day partitions that contain rows."""
        return {day for write in self.writes.values() for day in write.days}


def read_current_version(spark: SparkSession, folder: str) -> TableVersion:
    """Read the table's latest committed version. Its batch number is -1 before the first batch."""
    versions = [TableVersion(0, -1, None, {})]
    for slot in range(2):
        with suppress(json.JSONDecodeError):
            *header, writes = json.loads(
                files.read_bytes(spark, _version_file_path(folder, slot))
            )
            versions.append(
                TableVersion(
                    *header,
                    {name: WriteEntry(*fields) for name, fields in writes.items()},
                )
            )
    return max(versions, key=lambda version: version.number)


def find_unused_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield superseded and orphaned folders, which are safe to delete while no job is running."""
    writes = read_current_version(spark, folder).writes
    for name in files.names(spark, f"{folder}/data", "write-"):
        path = f"{folder}/data/{name}"
        if name not in writes:
            yield path
        elif not writes[name].is_whole:
            replaced_days = set(_list_day_partitions(spark, path)) - set(
                writes[name].days
            )
            yield from (f"{path}/day={day}" for day in sorted(replaced_days))


def _version_file_path(folder: str, number: int) -> str:
    return f"{folder}/version-{number % 2}.json"


def _list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        entry.removeprefix("day=") for entry in files.names(spark, path, "day=")
    )


class BatchTable:
    """A versioned table in ``folder``, optionally partitioned by the date column ``day``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        day: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day = day
        self._data = f"{folder}/data"
        self._own = files.FolderAllocator(spark, self._data)
        self._replaced: list[tuple[str, set[str]]] = []

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        return read_current_version(self.spark, self.folder)

    def is_empty(self, days: Iterable[date] | None = None) -> bool:
        """Return whether the table has no rows, or none for ``days``, using only metadata."""
        stored_days = self.version().days()
        return (
            not stored_days if days is None else stored_days.isdisjoint(map(str, days))
        )

    def read(self, days: Iterable[date | str | None] | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``. Other partitions are pruned before listing."""
        selected_days = None if days is None else {str(day or NO_DAY) for day in days}
        return self._read(self.version().writes, selected_days)

    def read_days_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the day partitions affected by ``batch_df``, or the whole table if unpartitioned."""
        if not self.day or self.is_empty():
            return self.read()
        return self.read(
            day for (day,) in batch_df.select(self._day_name()).distinct().collect()
        )

    def sweep(self) -> None:
        """Delete data written by this instance that the table no longer references."""
        self._own.remove(keep=self.version().writes)
        while self._replaced:
            name, days = self._replaced.pop()
            self._own.remove_inside(name, (f"day={day}" for day in days))

    def _day_name(self) -> Column:
        day = F.col(self.day).cast("string") if self.day else F.lit(None)
        return F.coalesce(day, F.lit(NO_DAY)).alias("day")

    def _read(
        self, writes: Mapping[str, WriteEntry], days: Collection[str] | None = None
    ) -> DataFrame:
        paths = []
        for name, write in writes.items():
            selected_days = [day for day in write.days if days is None or day in days]
            if write.is_whole and selected_days == write.days:
                paths.append(f"{self._data}/{name}")
            else:
                paths += [f"{self._data}/{name}/day={day}" for day in selected_days]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _laid_out(self, rows: DataFrame, apart: Column | None = None) -> DataFrame:
        """Select the table's columns, followed by the partition columns."""
        subpartition_cols = (
            [] if apart is None else [apart.cast("string").alias("part")]
        )
        return rows.select(*self.schema.names, self._day_name(), *subpartition_cols)

    def _balanced(self, rows: DataFrame, apart: Column | None = None) -> DataFrame:
        """Add partition columns and rebalance: large days span tasks, small days get one file."""
        output_df = self._laid_out(rows, apart)
        return output_df.hint("rebalance", "day") if self.day else output_df

    def _write(
        self, output_df: DataFrame, batch_no: int, tier: int = 0
    ) -> dict[str, WriteEntry]:
        """Stage ``output_df`` in a new folder that no version references yet."""
        self.sweep()
        name = self._own.new_name("write")
        partition_cols = output_df.columns[len(self.schema) :]
        output_df.write.partitionBy(*partition_cols).parquet(f"{self._data}/{name}")
        days = _list_day_partitions(self.spark, f"{self._data}/{name}")
        return {name: WriteEntry(days, batch_no, tier)} if days else {}

    def _publish(
        self,
        version: TableVersion,
        new_writes: Mapping[str, WriteEntry],
        replaced_days: Collection[str] = (),
    ) -> None:
        """Commit the next version, dropping ``replaced_days`` and then adding ``new_writes``."""
        writes, replaced_partitions = {}, []
        for name, write in version.writes.items():
            if removed_days := set(write.days).intersection(replaced_days):
                replaced_partitions.append((name, removed_days))
                write = write._replace(
                    days=sorted(set(write.days) - removed_days), is_whole=False
                )
            if write.days:
                writes[name] = write
        self._record(
            version._replace(number=version.number + 1, writes={**writes, **new_writes})
        )
        self._replaced += replaced_partitions

    def _record(self, version: TableVersion) -> None:
        content = json.dumps(version).encode()
        files.write_bytes(
            self.spark, _version_file_path(self.folder, version.number), content
        )


class AppendTable(BatchTable):
    """An append-only table whose rows include their ``batch_no``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        day: str | None = None,
    ) -> None:
        super().__init__(
            spark, folder, StructType([*schema]).add("batch_no", "long"), day
        )

    def append(
        self,
        batch_no: int,
        rows: DataFrame,
        apart: Column | None = None,
        note: str | None = None,
    ) -> None:
        """Append a batch unless already committed, subpartitioning by ``apart`` if given."""
        version = self.version()
        if batch_no > version.batch_no:
            batch_df = rows.withColumn("batch_no", F.lit(batch_no).cast("long"))
            new_writes = self._write(self._balanced(batch_df, apart), batch_no)
            self._publish(version._replace(batch_no=batch_no, note=note), new_writes)

    def read_after(self, batch_no: int) -> DataFrame:
        """Read the batches after ``batch_no``, scanning only the folders that contain them."""
        writes = self.version().writes
        newer_writes = {
            name: write for name, write in writes.items() if write.batch_no > batch_no
        }
        return self._read(newer_writes).filter(F.col("batch_no") > batch_no)

    def merge_small_writes(self) -> None:
        """Compact small writes to limit the folder count. Each row is rewritten once per tier."""
        for tier in range(LAST_TIER):
            version = self.version()
            tier_writes = {
                name: write
                for name, write in version.writes.items()
                if write.tier == tier
            }
            if len(tier_writes) < WRITES_PER_TIER:
                return
            new_writes = self._write(
                self._balanced(self._read(tier_writes)), version.batch_no, tier + 1
            )
            other_writes = {
                name: write
                for name, write in version.writes.items()
                if name not in tier_writes
            }
            self._publish(version._replace(writes=other_writes), new_writes)

    def compact(
        self,
        before: date,
        apart: Column | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> list[str]:
        """Compact day partitions older than ``before`` that have more files than their rows need.

        Returns the compacted days. Large days are salted evenly, with one bucket per target file.
        """
        version = self.version()
        # Spark prefixes years after 9999 with a plus sign, which sorts before digits.
        old_days = {
            day
            for day in version.days()
            if day < str(before) and not day.startswith("+")
        }
        if not old_days:
            return []
        subpartition = F.lit("") if apart is None else apart.cast("string")
        partition_key = F.struct(self._day_name(), subpartition.alias("part")).alias(
            "place"
        )
        file_counts_df = (
            self._read(version.writes, old_days)
            .groupBy(partition_key)
            .agg(
                F.ceil(F.count("*") / rows_per_file).alias("needed"),
                F.count_distinct("_metadata.file_path").alias("files"),
            )
        )
        with scratch_tables(self.spark) as materialize:
            file_counts_df = materialize(file_counts_df)
            fragmented_df = (
                file_counts_df.filter(F.col("files") > F.col("needed"))
                .select("place.day")
                .distinct()
            )
            if not (days := sorted(day for (day,) in fragmented_df.collect())):
                return []
            row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
                "ticket"
            )
            df = (
                self._read(version.writes, days)
                .select("*", partition_key, row_hash)
                .join(file_counts_df, "place")
            )
            repartitioned_df = df.repartition("place", F.pmod("ticket", "needed"))
            new_writes = self._write(
                self._laid_out(repartitioned_df, apart), version.batch_no, LAST_TIER
            )
        self._publish(version, new_writes, days)
        return days


class MergeTable(BatchTable):
    """A table that merges each batch with existing rows, replacing affected days in one write."""

    def merge(self, batch_no: int, merge_fn: Callable[[], DataFrame]) -> None:
        """Apply a batch unless already committed.

        ``merge_fn`` reads the table and returns the full contents of the changed day partitions,
        or of the whole table if it is unpartitioned.
        """
        version = self.version()
        if batch_no > version.batch_no:
            new_writes = self._write(self._balanced(merge_fn()), batch_no)
            changed_days = {day for write in new_writes.values() for day in write.days}
            self._publish(version._replace(batch_no=batch_no), new_writes, changed_days)

    def upsert(
        self,
        batch_no: int,
        changes_df: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes_df``, evaluating it only once.

        ``combine_fn`` reduces the incoming and existing rows to one row per key.
        """

        def merge_changes() -> DataFrame:
            # Materialize the changes so that collecting the affected days does not recompute them.
            df = (
                materialize(combine_fn(changes_df))
                if self.day and not self.is_empty()
                else changes_df
            )
            return combine_fn(df.unionByName(self.read_days_of(df).select(*df.columns)))

        with scratch_tables(self.spark) as materialize:
            self.merge(batch_no, merge_changes)
