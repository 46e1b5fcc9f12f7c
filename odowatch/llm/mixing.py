"""Mix sources to target weights by upsampling and downsampling their documents.

The only aggregate is a table with one row per source, which is never collected to the driver,
regardless of the number of sources. Documents are never partitioned by source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.llm.columns import attach, unique_column_name, with_struct_fields
from odowatch.operators.numbering import ROW_INDEX, with_row_index
from odowatch.workspace import materialize, scratch_tables

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. None matches the null source; unlisted sources get 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed_sources = with_row_index(sources.orderBy(F.asc_nulls_last("source")))
        weight_idx = (F.col(ROW_INDEX) % len(weights)).cast("int")
        return indexed_sources.withColumn("weight", F.lit(list(weights))[weight_idx])

    return add_weights


def plan_mix(
    docs: DataFrame,
    size: Column,
    weigh: WeightFunction,
    total_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add the per-source ``source_size``, ``target`` and ``rate``, and the per-row ``copies``.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped
    at ``max_rate`` times the source size, and the excess is redistributed to the other sources. A
    row gets ``floor(rate)`` copies, plus one with probability equal to the fractional part.
    Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic.

    Null is a valid source, and a null size counts as 0. Sources with zero size or weight get no
    copies. Duplicate rows each count towards the size and get the same number of copies. Rows with
    a null id are hashed by their size instead.
    """
    size = F.coalesce(size.cast("long"), F.lit(0))
    with scratch_tables(docs.sparkSession) as store:
        sources = store(docs.groupBy("source").agg(F.sum(size).alias("source_size")))
        targets = _allocate_targets(store(weigh(sources)), total_share, max_rate)
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias(
            "rate"
        )
        allocations = targets.select(
            "source", F.struct("source_size", "target", rate).alias("share")
        )
        allocations = materialize(allocations)
    allocation_col = unique_column_name(docs, "share")
    rate = F.col(allocation_col)["rate"]
    sampling_key = F.coalesce(
        F.col("doc_id").cast("string"), F.concat(F.lit("size "), size.cast("string"))
    )
    copies = F.floor(rate) + (
        _hash_to_uniform(seed, sampling_key) < rate - F.floor(rate)
    ).cast("long")
    mix_plan = attach(docs, F.col("source"), allocations, allocation_col)
    return with_struct_fields(
        mix_plan, F.col(allocation_col).withField("copies", copies)
    ).drop(allocation_col)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a zero-based ``copy`` index."""
    sampled_docs = mix_plan.filter(F.col("copies") > 0)
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _allocate_targets(
    sources: DataFrame, total_share: float, max_rate: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per weight until no new source is capped."""
    weight = F.col("weight").cast("double")
    cap = float(max_rate) * F.col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = next_level


def _hash_to_uniform(seed: int, key: Column) -> Column:
    """Return a uniform value in [0, 1) from the first 48 bits of the MD5 of "seed:key"."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") / 2**48
