"""Helpers for running NumPy code on size-limited batches of text inside Spark tasks."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odowatch.sources import files
from odowatch.workspace import new_folder_path

# Small enough for a batch's arrays to fit in the CPU cache.
BATCH_BYTES = 2**20
# Per-row overhead added to the text size, so that batches of tiny texts are also bounded.
ROW_BYTES = 256
# Number of chunks an array is split into so that tasks can sum them in parallel.
SUM_PARTS = 1024
# This session setting caps the approximate byte size of the batches Spark sends to Python.
# Each batch is copied several times off-heap, so Spark's default is too large for text data.
TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 3 * BATCH_BYTES

Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors through a zip archive in the shared folder."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_folder_path(spark, package.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package and set the Arrow batch size limit if the session does not have one."""
    ship_package(spark)
    if spark.conf.get(TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(TRANSFER_BYTES_SETTING, TRANSFER_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not retain it across jobs."""
    pa.default_memory_pool().release_unused()


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``.

    An item larger than ``max_size`` gets its own slice.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop_at_limit = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, side="right"
        )
        stop = max(start + 1, int(stop_at_limit))
        yield slice(start, stop)
        start = stop


def batch_slices_by_bytes(
    values: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return `batch_slices` for a string or binary column, by byte length plus row overhead."""
    return batch_slices(
        pc.binary_length(values).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to strings, treating null as empty and replacing invalid UTF-8."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Mapping[str, Iterable]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields declared in ``schema_ddl``.

    ``func`` receives the first column decoded by `decode_strings` and any others as lists. It must
    return one value per row for each field. Columns not passed to the UDF stay in the JVM.
    """
    prepare_session(spark)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def apply_in_batches(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in batch_slices_by_bytes(texts, batch_bytes):
            result = func(
                decode_strings(texts[row_slice]),
                *(col[row_slice].to_pylist() for col in extra_cols),
            )
            columns = [pa.array(result[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        release_memory()
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply_in_batches, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` with `DataFrame.mapInArrow`, making this package available on executors."""
    prepare_session(df.sparkSession)

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_and_release, schema_ddl)


def sum_arrays(
    df: DataFrame,
    func: Callable[[pa.Array], np.ndarray],
    shape: int | tuple[int, ...],
    dtype: type,
    batch_bytes: int = 4 * BATCH_BYTES,
) -> np.ndarray:
    """Apply ``func`` to each batch of a single-column DataFrame and sum the resulting arrays.

    Each task computes a partial sum, and the partial sums are merged after a shuffle. The driver
    therefore receives one array of ``shape`` regardless of the number of tasks.
    """
    schema = "part long, total binary"

    def to_record_batch(parts: Mapping[int, np.ndarray]) -> pa.RecordBatch:
        totals = pa.array([total.tobytes() for total in parts.values()], pa.binary())
        return pa.record_batch(
            {"part": pa.array(list(parts), pa.int64()), "total": totals}
        )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for row_slice in batch_slices_by_bytes(batch[0], batch_bytes):
                total += func(batch[0][row_slice])
        if total.any():
            yield to_record_batch(
                dict(enumerate(np.array_split(total.ravel(), SUM_PARTS)))
            )

    def merge_partial_sums(batches: Batches) -> Batches:
        parts = defaultdict(dtype)
        for batch in batches:
            for part, total in zip(
                batch["part"].to_pylist(), batch["total"].to_pylist()
            ):
                parts[part] += np.frombuffer(total, dtype)
        yield to_record_batch(parts)

    partial_sums = map_batches(df, sum_partition, schema).repartition("part")
    parts = sorted(map_batches(partial_sums, merge_partial_sums, schema).collect())
    if not parts:
        return np.zeros(shape, dtype)
    return np.frombuffer(b"".join(total for _, total in parts), dtype).reshape(shape)
