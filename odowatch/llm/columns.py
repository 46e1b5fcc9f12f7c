"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key and default for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES_SETTING = "spark.odowatch.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def attach(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialized (key, value) lookup table, adding its value as ``output_col``.

    The join is null-safe. The size of ``lookup_df`` is estimated first. A small lookup is broadcast
    to avoid shuffling the texts; otherwise both sides are shuffled, in a join whose skewed keys
    adaptive query execution can split.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    (size_bytes,) = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    lookup_key = unique_column_name(df, f"{output_col}_key")
    lookup_df = lookup_df.toDF(lookup_key, output_col)
    if (size_bytes or 0) <= threshold:
        lookup_df = F.broadcast(lookup_df)
    return df.join(lookup_df, join_key.eqNullSafe(F.col(lookup_key)), "left").drop(
        lookup_key
    )


def document_key() -> Column:
    """Build a document key that tolerates duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
