"""CSV snapshots of the source extracts used to build the nightly reports."""

from pyspark.sql import DataFrame, SparkSession

from odowatch.operators.numbering import ROW_INDEX, with_row_index
from odowatch.sources import schemas
from odowatch.sources.csv_files import read_csv, write_csv
from odowatch.sources.schemas import TableSpec

# The file name and schema of each snapshot.
USERS = TableSpec("vt_user.csv", schemas.USERS.schema)
HISTORY = TableSpec("history.csv", schemas.LOG_SCHEMA)
ACCOUNTS = TableSpec("account.csv", schemas.ACCOUNTS.schema)


def extract_snapshot(rows: DataFrame, snapshot: TableSpec) -> DataFrame:
    """Materialize a snapshot's columns with a row index, isolated from later source changes.

    A period's logs are skewed: dense in a few input splits and sparse in the rest. Rebalancing
    evens out both the task sizes of the expensive CSV write and the output file sizes.
    """
    columns = snapshot.schema.names
    return with_row_index(rows.select(*columns).hint("rebalance", *columns))


def save_snapshot(extract: DataFrame, snapshot: TableSpec, folder: str) -> None:
    """Overwrite the snapshot in ``folder`` with ``extract``."""
    write_csv(extract, f"{folder}/{snapshot.name}")


def read_snapshot(spark: SparkSession, snapshot: TableSpec, folder: str) -> DataFrame:
    """Read a saved snapshot. Empty strings and NaN become null; all other values are preserved."""
    return read_csv(spark, f"{folder}/{snapshot.name}", snapshot.schema).drop(ROW_INDEX)
