"""Text quality filters based on tokenizer fertility, measured with public vocabularies.

Prose in a given language tokenizes at a fairly consistent rate. Noise and all-caps text need many
more tokens, encoding errors trigger byte fallback, and lists and looping text have low token
entropy. Typical values vary by language and script, so tolerance bands are fitted to the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odowatch.llm.arrays import SparseRows, lengths_to_offsets, offsets_to_segment_ids
from odowatch.llm.columns import attach, with_struct_fields
from odowatch.llm.tasks import make_text_udf
from odowatch.llm.vocabularies import (
    ENCODING_BATCH_BYTES,
    TokenBatch,
    piece_model,
    rank_model,
    broadcast_vocabulary,
)
from odowatch.llm.words import WHITESPACE_CHARS, TextBuffer
from odowatch.workspace import materialize

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Entropy is computed over chunks of this many tokens to make it independent of text length.
ENTROPY_TOKENS = 128
# Number of evenly spaced quantiles used to summarize the distribution of each group.
QUANTILES = 401
# Values more than this many spreads from the group's centre are excluded when fitting its band.
CORE_SPREADS = 2
# Unlisted scripts are reported as "Other", and texts without letters as "None".
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed range of a metric: ``below`` spreads under to ``above`` over its group's centre.

    The centre is the median of the group's densest half. The spread is the width of that half,
    floored at ``least_spread``. Unlike quartiles, these estimates are robust when a third of the
    group is outliers. They break down as the outlier fraction approaches one half.
    """

    measure: str
    least_spread: float
    below: float = float("inf")
    above: float = float("inf")


@dataclass(frozen=True)
class FertilityRules:
    """Base rule thresholds, vocabulary files and tolerance bands for the fertility filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    piece_vocabulary: str = "piece_bpe_32k.model"
    byte_vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", least_spread=0.1, below=4, above=8),
        ToleranceBand("chars_per_byte_token", least_spread=0.1, below=4, above=8),
        ToleranceBand("fallback_share", least_spread=0.02, above=4),
        ToleranceBand("token_entropy", least_spread=0.015, below=4),
    )


def apply_fertility_rules(
    docs: DataFrame,
    language: str | None = None,
    rules: FertilityRules = FertilityRules(),
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, the `measure_texts` columns, ``base_failed``, ``outside`` and ``kept``.

    Short or repetitive documents fail the base rules. The rest are grouped by script and by the
    column named by ``language``, with null as a separate group. ``outside`` lists the metrics that
    fall outside their group's band. A document is kept if it passes the base rules and that list is
    empty. Bands are fitted on deduplicated rows, so duplicates cannot bias them. A null text has
    zero words, and the only document in a group is always within its bands.
    """
    language_col = (
        (F.col(language) if language else F.lit(None)).cast("string").alias("language")
    )
    metrics = measure_texts(
        docs.select("doc_id", language_col, "text"), rules, tokenizer_folder
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = materialize(
        metrics.drop("text").withColumn(
            "base_failed", (n_words < rules.min_words) | is_repetitive
        )
    )
    group_key = F.struct("language", "script")
    with_baselines = attach(
        metrics,
        group_key,
        materialize(_compute_group_baselines(metrics, group_key, rules)),
        "norms",
    )
    violations = [F.when(_is_outside_band(band), band.measure) for band in rules.bands]
    return (
        with_baselines.withColumn(
            "outside", F.array_compact(F.array(*violations).cast("array<string>"))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))
        .drop("norms", "language")
    )


def measure_texts(
    docs: DataFrame,
    rules: FertilityRules = FertilityRules(),
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Add full-text quality metrics. Words are tokenized separately; texts without any get zeros.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (`SYMBOLS` matches)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by an eight-word window that occurs more than once
    - ``script``: the `SCRIPTS` entry with the most letters, with ties broken by list order
    - ``chars_per_token`` and ``chars_per_byte_token``: for the piece and byte vocabularies
    - ``fallback_share``: fraction of piece vocabulary tokens that are byte fallbacks
    - ``token_entropy``: entropy of the piece tokens, from 0 (all identical) to 1 (all distinct)
    """
    spark = docs.sparkSession
    piece_vocab_bc = broadcast_vocabulary(
        spark, rules.piece_vocabulary, tokenizer_folder
    )
    byte_vocab_bc = broadcast_vocabulary(spark, rules.byte_vocabulary, tokenizer_folder)

    def compute_metrics(batch: list[str]) -> dict[str, np.ndarray | list]:
        texts = TextBuffer(batch)
        words = texts.words()
        script_patterns = (rf"[\p{{L}}&&\p{{{script}}}]" for script in SCRIPTS)
        char_counts = texts.count_characters(
            f"[^{WHITESPACE_CHARS}]", SYMBOLS, r"\p{L}", *script_patterns
        )
        word_chars = char_counts.sum(axis=1)
        letter_counts = np.roll(char_counts[:, 2:], -1, axis=1)
        script = np.array([*SCRIPTS, "Other"])[letter_counts.argmax(axis=1)]
        arrow_words = words.as_arrow()
        n_byte_tokens = np.diff(
            rank_model(byte_vocab_bc.value)(arrow_words, words.bounds).bounds
        )
        encode, is_fallback = piece_model(piece_vocab_bc.value)
        tokens = encode(arrow_words, words.bounds)
        n_tokens = np.maximum(1, np.diff(tokens.bounds))
        fallback_offsets = np.searchsorted(
            np.flatnonzero(is_fallback[tokens.ids]), tokens.bounds
        )
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": char_counts[:, 1],
            "n_dup_lines": [_count_duplicate_lines(text) for text in batch],
            "n_repeat_words": [
                _count_repeated_words(windows)
                for windows in words.windows(REPEAT_WINDOW)
            ],
            "script": np.where(letter_counts.any(axis=1), script, "None"),
            "chars_per_token": word_chars / n_tokens,
            "chars_per_byte_token": word_chars / np.maximum(1, n_byte_tokens),
            "fallback_share": np.diff(fallback_offsets) / n_tokens,
            "token_entropy": _normalized_entropy(tokens, len(is_fallback)),
        }

    schema = """
        n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
        script string, chars_per_token double, chars_per_byte_token double,
        fallback_share double, token_entropy double
    """
    return with_struct_fields(
        docs,
        make_text_udf(spark, compute_metrics, schema, ENCODING_BATCH_BYTES)("text"),
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE_CHARS)]
    return len(lines) - len(set(lines))


def _count_repeated_words(windows: np.ndarray) -> int:
    """Count the words covered by ``windows`` that occur more than once in a text."""
    sorted_windows = np.sort(windows)
    duplicates = sorted_windows[1:][sorted_windows[1:] == sorted_windows[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(windows), mode="clip") == windows
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _normalized_entropy(tokens: TokenBatch, vocabulary_size: int) -> np.ndarray:
    """Return each text's within-chunk token entropy as a fraction of the maximum possible."""
    chunk_offsets = lengths_to_offsets(-(-np.diff(tokens.bounds) // ENTROPY_TOKENS))
    text_ids = offsets_to_segment_ids(chunk_offsets)
    chunk_starts = tokens.bounds[text_ids] + ENTROPY_TOKENS * (
        np.arange(len(text_ids)) - chunk_offsets[text_ids]
    )
    chunk_bounds = np.append(chunk_starts, len(tokens.ids))
    counts = SparseRows.counting(
        offsets_to_segment_ids(chunk_bounds), tokens.ids, len(text_ids), vocabulary_size
    )
    chunk_sizes = np.diff(chunk_bounds)
    chunk_redundancy = counts.row_sums(counts.values * np.log2(counts.values))
    redundant_bits = np.bincount(text_ids, chunk_redundancy, len(chunk_offsets) - 1)
    max_bits = np.bincount(
        text_ids, chunk_sizes * np.log2(chunk_sizes), len(chunk_offsets) - 1
    )
    return np.clip((max_bits - redundant_bits) / np.maximum(1, max_bits), 0, 1)


def _compute_group_baselines(
    metrics: DataFrame, group_key: Column, rules: FertilityRules
) -> DataFrame:
    """Estimate each metric's centre and spread per group. Rounding bounds the aggregation state."""
    metric_names = [band.measure for band in rules.bands]
    probabilities = F.lit(np.linspace(0, 1, QUANTILES))
    quantiles = [
        F.percentile(F.round(name, 3), probabilities).alias(name)
        for name in metric_names
    ]
    baseline_udf = F.udf(_estimate_location_scale, "centre double, spread double")
    baselines = [
        baseline_udf(b.measure, F.lit(float(b.least_spread))).alias(b.measure)
        for b in rules.bands
    ]
    return (
        metrics.filter(~F.col("base_failed"))
        .select(group_key.alias("key"), "word_chars", *metric_names)
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("documents"), *quantiles)
        .select("key", F.struct("documents", *baselines).alias("norms"))
    )


def _estimate_location_scale(
    quantiles: list[float], least_spread: float
) -> tuple[float, float]:
    """Return the centre and spread of the densest half, trimming outliers until none remain.

    Untrimmed outliers count towards the size of the half, so they would inflate its width.
    """
    values = np.array(quantiles)
    while True:
        half = len(values) // 2
        widths = values[half:] - values[: len(values) - half]
        start = widths.argmin()
        centre = values[start + half // 2]
        spread = max(widths[start], least_spread)
        is_inlier = np.abs(values - centre) <= CORE_SPREADS * spread
        if is_inlier.all():
            return float(centre), float(spread)
        values = values[is_inlier]


def _is_outside_band(band: ToleranceBand) -> Column:
    baseline = F.col("norms")[band.measure]
    scaled_deviation = (F.col(band.measure) - baseline["centre"]) / baseline["spread"]
    return ~scaled_deviation.between(-band.below, band.above)
