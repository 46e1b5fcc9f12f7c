"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector over hashed byte n-grams of its case-folded
letters. Spherical k-means fits a few centroids per language to cover different scripts or styles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odowatch.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    normalize_rows,
)
from odowatch.llm.columns import with_struct_fields
from odowatch.llm.tasks import sum_arrays, make_text_udf
from odowatch.llm.words import normalize_texts
from odowatch.workspace import scratch_tables

UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 15
BUCKETS = 2**BUCKET_BITS

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for fitting the language centroids.

    Each language is fitted in its own task on a deterministic random sample of at most ``examples``
    full documents. To bound the model size, more than ``max_languages`` labels raises an error.
    A text is rejected if its cosine similarity is below ``slack`` times the ``outlier_share``
    quantile of the similarities of the nearest language's training examples.
    """

    examples: int = 1000
    max_languages: int = 256
    centroids: int = 4
    iterations: int = 8
    outlier_share: float = 0.05
    slack: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. Each column of ``centroids`` has a language label and a distance threshold."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    max_distances: np.ndarray


def fit_languages(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Examples are deduplicated by their n-gram counts within each language.
    """
    spark = docs.sparkSession
    ngram_udf = make_text_udf(
        spark, lambda texts: {"grams": _count_ngrams(texts).pack()}, "grams binary"
    )
    sample = _sample_per_language(
        docs.filter(F.isnotnull("lang") & F.isnotnull("text")), config
    )
    with scratch_tables(spark) as store:
        examples = store(
            sample.select("lang", ngram_udf("text")["grams"].alias("grams")).distinct()
        )
        examples = examples.filter(F.octet_length("grams") > 0)
        doc_freqs = sum_arrays(
            examples.select("grams"), _document_frequencies, BUCKETS, np.int64
        )
        idf = (1 + np.log((1 + examples.count()) / (1 + doc_freqs))).astype(np.float32)
        centroids_df = examples.groupBy("lang").applyInArrow(
            lambda group: _fit_language(group, idf, config),
            "lang string, centroid binary, distance double",
        )
        rows = sorted(centroids_df.collect()) or [
            (UNDETERMINED, bytes(4 * BUCKETS), 0.0)
        ]
    languages, centroids, distances = zip(*rows)
    centroid_matrix = np.column_stack(
        [np.frombuffer(centroid, np.float32) for centroid in centroids]
    )
    return LanguageModel(
        idf, centroid_matrix, np.array(languages, object), np.array(distances)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_language``, ``score`` (cosine similarity), ``rejected`` and ``language``.

    A text too far from its nearest centroid is rejected and its ``language`` is set to "und". If
    the text is null or has no letters, or the model is empty, ``nearest_language`` is also "und"
    and the score is 0. Ties are broken by language name in ascending order.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> dict[str, np.ndarray]:
        local_model = model_bc.value
        has_letter = np.array([bool(_LETTER.search(text)) for text in texts])
        similarities = (
            _tf_idf(_count_ngrams(texts), local_model.idf) @ local_model.centroids
        )
        nearest_idx = similarities.argmax(axis=1)
        score = np.clip(similarities.max(axis=1), 0, 1).astype(np.float64) * has_letter
        nearest_language = np.where(
            has_letter, local_model.languages[nearest_idx], UNDETERMINED
        )
        rejected = 1 - score > local_model.max_distances[nearest_idx]
        return {
            "nearest_language": nearest_language,
            "score": score,
            "rejected": rejected,
            "language": np.where(rejected, UNDETERMINED, nearest_language),
        }

    schema = "nearest_language string, score double, rejected boolean, language string"
    return with_struct_fields(
        docs, make_text_udf(docs.sparkSession, predict, schema)("text")
    )


def _sample_per_language(
    labelled_docs: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample about ``examples`` rows per language, using a row hash to avoid shuffling texts."""
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(lang_counts) > config.max_languages:
        raise ValueError(f"lang has more than {config.max_languages} values")
    map_entries = [
        F.lit(value)
        for lang, count in lang_counts
        for value in (lang, config.examples / count)
    ]
    sample_fraction = F.create_map(*map_entries).cast("map<string, double>")[
        F.col("lang")
    ]
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(config.seed), "doc_id", "text"), F.lit(2**53)) / 2**53
    )
    return labelled_docs.filter(uniform_hash < sample_fraction)


def _count_ngrams(batch: list[str]) -> SparseRows:
    """Count hashed byte n-grams over each text's letter runs, delimited by single null bytes."""
    texts = normalize_texts(batch)
    is_letter = texts.classify(r"[\p{L}\p{M}]").view(bool)
    keep_mask = is_letter | np.append(False, is_letter[:-1])
    letter_bytes = b"\0" + (texts.data * is_letter)[keep_mask].tobytes() + bytes(4)
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(
            np.add.reduceat(keep_mask, texts.bounds[:-1], dtype=np.int64)
        )
    )
    byte_windows = np.ndarray(len(text_ids), "<u4", letter_bytes, strides=(1,)).copy()
    rows, buckets = [], []
    for size in GRAM_SIZES:
        end_text_ids = text_ids[size - 2 :]
        in_same_text = text_ids[: len(end_text_ids)] == end_text_ids
        hashes = (
            byte_windows[: len(in_same_text)][in_same_text] << 8 * (4 - size)
        ) + size
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x9E3779B1)
        rows.append(end_text_ids[in_same_text])
        buckets.append(hashes >> 32 - BUCKET_BITS)
    return SparseRows.counting(
        np.concatenate(rows), np.concatenate(buckets), len(batch), BUCKETS
    )


def _document_frequencies(packed: pa.Array) -> np.ndarray:
    return np.bincount(SparseRows.unpack(packed.to_pylist()).columns, minlength=BUCKETS)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.with_values(
        (1 + np.log(counts.values)) * idf.take(counts.columns)
    ).normalised()


def _fit_language(
    examples: pa.Table, idf: np.ndarray, config: LanguageTrainingConfig
) -> pa.Table:
    """Run spherical k-means from random initial assignments, dropping empty clusters."""
    packed = sorted(examples["grams"].to_pylist())
    np.random.default_rng(config.seed).shuffle(packed)
    vectors = _tf_idf(SparseRows.unpack(packed[: config.examples]), idf)
    assignments = np.arange(len(vectors)) % config.centroids
    for _ in range(config.iterations):
        flat_indices = (
            np.repeat(assignments, np.diff(vectors.bounds)) * BUCKETS + vectors.columns
        )
        sums = np.bincount(
            flat_indices, vectors.values, config.centroids * BUCKETS
        ).reshape(-1, BUCKETS)
        centroids = normalize_rows(sums[sums.any(axis=1)]).astype(np.float32)
        similarities = vectors @ np.ascontiguousarray(centroids.T)
        assignments = similarities.argmax(axis=1)
    min_similarity = config.slack * np.quantile(
        similarities.max(axis=1), config.outlier_share
    )
    language_fields = {
        "lang": examples["lang"][0].as_py(),
        "distance": 1 - float(min_similarity),
    }
    return pa.Table.from_pylist(
        [{**language_fields, "centroid": row.tobytes()} for row in centroids]
    )
