"""Readers and writers for the CSV format shared by snapshots and reports.

A CSV is a folder of part files whose names sort in row order. Each part starts with the header,
and the unnamed first column is a row index across all parts. Nulls are empty fields, whitespace is
preserved, and only fields with commas, quotes or line breaks are quoted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from odowatch.functions.formats import format_reading
from odowatch.operators.numbering import ROW_INDEX
from odowatch.sources import files

# Multiline CSV files are not splittable, so part files are kept small enough for a single task
# or a spreadsheet to open.
RECORDS_PER_PART = 250_000
BYTES_PER_PART = 64 * 2**20

_INDEX_LABEL = ""
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORD = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def max_records_per_part(rows: DataFrame) -> int:
    """Compute the record limit per part file, assuming every record is as large as the largest."""
    csv_record = F.to_csv(F.struct("*"), {**_DIALECT, "emptyValue": ""})
    (max_record_bytes,) = rows.agg(F.max(F.octet_length(csv_record) + 1)).first()
    return max(1, min(RECORDS_PER_PART, BYTES_PER_PART // (max_record_bytes or 1)))


def write_csv(rows: DataFrame, path: str, records_per_part: int | None = None) -> None:
    """Write ``rows``, which must include a row index, overwriting any CSV at ``path``."""
    if not path.endswith(".csv"):
        raise ValueError(f"{path} is not the name of a CSV")
    data_cols = [
        format_reading(rows[name]).alias(name) if dtype == "double" else rows[name]
        for name, dtype in rows.dtypes
        if name != ROW_INDEX
    ]
    (
        rows.select(rows[ROW_INDEX].alias(_INDEX_LABEL), *data_cols)
        .write.options(**_DIALECT, emptyValue="")
        .option("maxRecordsPerFile", records_per_part or RECORDS_PER_PART)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .csv(path, mode="overwrite")
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the CSV at ``path`` was fully written, based on its ``_SUCCESS`` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV's row index and ``schema`` columns. ``headings`` maps columns to header labels.

    The read fails if a header or record does not match the schema.
    """
    file_schema = StructType().add(_INDEX_LABEL, LongType())
    for field in schema:
        file_schema.add((headings or {}).get(field.name, field.name), field.dataType)
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, file_schema).toDF(ROW_INDEX, *schema.names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV record as raw text. The header is ``record_no`` 0."""
    first_part = files.part_files(spark, path)[0]
    records_df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("part"),
        F.posexplode(F.regexp_extract_all("value", F.lit(_RECORD))).alias(
            "line", "record_text"
        ),
    )
    is_header = F.col("line") == 0
    row_index = F.substring_index("record_text", ",", 1).cast("bigint")
    return records_df.filter(~is_header | (F.col("part") == first_part)).select(
        F.when(is_header, 0).otherwise(row_index + 1).alias("record_no"), "record_text"
    )
