"""Parse raw lines from saved CSV snapshots into typed logs.

Spark's CSV reader is too permissive for an archive: it accepts unclosed quotes, padded numbers and
partial timestamps. This parser validates fields strictly and rejects malformed lines without
failing the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.sources.schemas import LOG_COLUMNS, LOG_SCHEMA

WRONG_FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# Matches one CSV field: quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_FIELD_COUNT = 1 + len(LOG_COLUMNS)

# Patterns that non-empty fields must match. An event type can be any text.
_DECIMAL_PATTERN = r"-?\d+(\.\d+)?"
_VALUE_PATTERNS = {
    "user_id": r"-?\d+(\.0)?",
    "create_date": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
    "physical_odometer_km": _DECIMAL_PATTERN,
    "odometer_km": _DECIMAL_PATTERN,
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and add the five parsed log columns and ``reject_reason``.

    Valid lines have a null ``reject_reason``; rejected lines have null log columns.
    """
    split_df = _with_columns_evaluated_once(
        lines_df.filter(F.col("line_no") != 1), fields=_split_fields(F.col("line_text"))
    )
    text_cols = {
        name: _unquote(F.get("fields", i))
        for i, name in enumerate(LOG_COLUMNS, start=1)
    }
    text_df = split_df.withColumns(
        {f"{name}_text": text for name, text in text_cols.items()}
    )
    parsed_df = _with_columns_evaluated_once(
        text_df, **{name: _parse_field(name) for name in LOG_COLUMNS}
    )

    has_invalid_value = F.lit(False)
    for name in _VALUE_PATTERNS:
        has_invalid_value |= (F.col(f"{name}_text") != "") & F.isnull(name)
    has_valid_field_count = F.array_size("fields").eqNullSafe(_FIELD_COUNT)
    reason = F.when(~has_valid_field_count, WRONG_FIELD_COUNT).when(
        has_invalid_value, BAD_VALUE
    )
    return parsed_df.withColumn("reject_reason", reason).select(
        *lines_df.columns,
        *(
            F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
            for name in LOG_COLUMNS
        ),
        "reject_reason",
    )


def get_valid_logs(lines_df: DataFrame) -> DataFrame:
    """Return the logs parsed from valid lines, each with its snapshot's ``extract_date``."""
    return (
        parse_lines(lines_df)
        .filter(F.isnull("reject_reason"))
        .select(*LOG_COLUMNS, "extract_date")
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that filter pushdown cannot re-evaluate them."""
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline_outer(F.array(struct_col)))


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes, or return null if its quoting is malformed.

    Most lines have no quotes and need only a plain split.
    """
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"'), unquoted).otherwise(text)


def _parse_field(name: str) -> Column:
    """Cast a field to its schema type, returning null if it is empty, malformed or out of range."""
    text = F.col(f"{name}_text")
    if name not in _VALUE_PATTERNS:
        return F.when(text != "", text)
    normalized = F.substring_index(text, ".", 1) if name == "user_id" else text
    return F.when(
        text.rlike(rf"\A{_VALUE_PATTERNS[name]}\z"),
        normalized.try_cast(LOG_SCHEMA[name].dataType),
    )
