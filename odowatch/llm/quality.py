"""Quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Each feature has a linear weight and a latent vector, and a pairwise interaction is the dot product
of two latent vectors. The sum over all pairs equals half of (the square of the sum minus the sum of
the squares), so scoring is linear in the number of non-zero features of a document.
"""

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from odowatch.llm.arrays import SparseRows
from odowatch.llm.columns import with_struct_fields
from odowatch.llm.tasks import Batches, map_batches, make_text_udf
from odowatch.llm.words import TextBuffer, Words, distinct
from odowatch.workspace import Materializer, scratch_tables

WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
NUM_HASHED_FEATURES = WORD_BUCKETS + METADATA_BUCKETS

# Character classes whose ratios are used as features. Later classes take precedence.
CHARACTER_CLASSES = (
    r"\S",
    r"[\p{L}\p{M}]",
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:'\"()\-]",
    r"[!?]",
    r"\n",
)
# One ratio per character class, plus the six other features from `_compute_structure_features`.
NUM_STRUCTURE_FEATURES = len(CHARACTER_CLASSES) + 6
# Clip z-scores at this value so that an outlier cannot dominate the other features.
MAX_DEVIATIONS = 4


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Training uses a deterministic random sample of the labelled documents, capped at ``max_rows``
    rows and ``max_bytes`` of features. A single task holds the sample in memory and returns only
    the model.
    """

    max_rows: int = 20_000
    max_bytes: int = 64 * 2**20
    factors: int = 8
    steps: int = 300
    batch_rows: int = 128
    learning_rate: float = 0.05
    penalty: float = 1e-3
    seed: int = 0


class Features(NamedTuple):
    """Hashed word and metadata features and structure statistics, with one row per document."""

    hashed: SparseRows
    statistics: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine and its feature scaling.

    ``parameters`` has one row per feature, with the structure statistics last. Each row holds the
    linear weight followed by the latent vector.
    """

    metadata: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    parameters: np.ndarray

    def design(self, features: Features) -> SparseRows:
        """Build the design matrix from the hashed features and standardised statistics."""
        z_scores = (features.statistics - self.centre) / self.scale
        values = np.clip(z_scores / MAX_DEVIATIONS, -1, 1)
        columns = np.broadcast_to(
            NUM_HASHED_FEATURES + np.arange(NUM_STRUCTURE_FEATURES), values.shape
        )
        return _append_entries(features.hashed, columns, values)

    def predict(self, matrix: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of label 1 and the weighted sum of its latent vectors."""
        sums = matrix @ self.parameters
        latent_vectors = self.parameters[:, 1:]
        latent_sums = sums[:, 1:]
        squared_norms = np.einsum("ij,ij->i", latent_vectors, latent_vectors)
        self_terms = matrix.row_sums(
            matrix.values**2 * squared_norms.take(matrix.columns)
        )
        logits = (
            self.bias + sums[:, 0] + ((latent_sums**2).sum(axis=1) - self_terms) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, latent_sums


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train the classifier on ``labels``, which maps ``doc_id`` to ``quality`` (0 or 1).

    ``metadata_cols`` lists additional columns of ``docs`` to use as features. Null, conflicting and
    unmatched labels are ignored, and duplicate rows count once. With no training examples, the
    model scores every text 0.5.
    """
    metadata_cols = tuple(metadata_cols)

    def fit_partition(batches: Batches) -> Batches:
        examples = [example for batch in batches for example in batch.to_pylist()]
        yield pa.record_batch(
            {"model": [pickle.dumps(_fit(examples, metadata_cols, config))]}
        )

    with scratch_tables(docs.sparkSession) as materialize:
        sample = _sample_examples(docs, labels, metadata_cols, config, materialize)
        model_rows = map_batches(
            sample.repartition(1), fit_partition, "model binary"
        ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else _fit([], metadata_cols, config)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality.

    Null text is treated as empty.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str], tags: list[list[str]]) -> dict[str, np.ndarray]:
        return {
            "score": model_bc.value.predict(
                model_bc.value.design(extract_features(texts, tags))
            )[0]
        }

    score_udf = make_text_udf(docs.sparkSession, score_batch, "score double")
    return with_struct_fields(
        docs, score_udf("text", _metadata_tags(docs, model.metadata))
    )


def extract_features(texts: list[str], tags: list[list[str]]) -> Features:
    """Extract features from a batch of texts. All must have the same number of metadata tags."""
    buffer = TextBuffer(texts)
    words = buffer.words(lower_ascii=True)
    buckets = words.hashes & (WORD_BUCKETS - 1)
    counts = SparseRows.counting(words.owners, buckets, len(texts), WORD_BUCKETS)
    bag_of_words = counts.with_values(np.sqrt(counts.values)).normalised()
    hashes = np.array(
        [[xxhash.xxh32_intdigest(tag.encode()) for tag in row] for row in tags], int
    )
    hashed = _append_entries(
        bag_of_words, WORD_BUCKETS + hashes % METADATA_BUCKETS, np.ones(hashes.shape)
    )
    return Features(hashed, _compute_structure_features(texts, buffer, words, counts))


def _compute_structure_features(
    texts: list[str], buffer: TextBuffer, words: Words, counts: SparseRows
) -> np.ndarray:
    """Compute log word count, log characters per word, and character and repetition ratios.

    The ratios are square-root transformed to spread out small but informative values.
    """
    n_chars = np.maximum(1, [len(text) for text in texts])
    n_words = np.maximum(1, words.counts)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    duplicate_trigrams = [
        len(trigrams) - len(distinct(trigrams)) for trigrams in words.windows(3)
    ]
    ratios = [
        buffer.count_characters(*CHARACTER_CLASSES) / n_chars[:, None],
        np.diff(counts.bounds) / n_words,
        counts.row_sums(counts.values * (counts.values - 1)) / n_words**2,
        np.bincount(words.owners[1:][repeats_previous], minlength=len(texts)) / n_words,
        duplicate_trigrams / n_words,
    ]
    log_lengths = np.log1p(words.counts), np.log(n_chars / n_words)
    return np.column_stack([*log_lengths, np.sqrt(np.column_stack(ratios))])


def _append_entries(
    matrix: SparseRows, columns: np.ndarray, values: np.ndarray
) -> SparseRows:
    """Append each row of ``columns`` and ``values`` to the corresponding row of ``matrix``."""
    row_ends = np.repeat(matrix.bounds[1:], columns.shape[1])
    return SparseRows(
        matrix.bounds + columns.shape[1] * np.arange(len(matrix.bounds)),
        np.insert(matrix.columns, row_ends, columns.ravel()),
        np.insert(matrix.values, row_ends, values.ravel()),
    )


def _metadata_tags(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Build an array with one ``name=value`` tag per metadata column.

    Numeric values are bucketed on a signed log2 scale, and null is its own category.
    """
    tags = []
    for name in metadata_cols:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1))
        tags.append(
            F.concat_ws("=", F.lit(name), F.make_valid_utf8(value.cast("string")))
        )
    return F.array(*tags).cast("array<string>")


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str],
    config: QualityTrainingConfig,
    materialize: Materializer,
) -> DataFrame:
    """Sample training examples within the configured row and byte limits.

    Each row has its features, its ``quality`` label and ``ticket``, a deterministic hash used for
    ordering and deduplication.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_rows)
    )

    def pack_features(texts: list[str], tags: list[list[str]]) -> dict[str, list]:
        features = extract_features(texts, tags)
        return {
            "hashed": features.hashed.pack(),
            "statistics": list(features.statistics),
        }

    features_udf = make_text_udf(
        docs.sparkSession, pack_features, "hashed binary, statistics array<double>"
    )
    tagged = docs.select(
        "doc_id", "text", _metadata_tags(docs, metadata_cols).alias("tags")
    )
    features_df = with_struct_fields(
        tagged.join(F.broadcast(sampled_labels), "doc_id"), features_udf("text", "tags")
    )
    sample_key = F.xxhash64("doc_id", "text", "tags").alias("ticket")
    examples = materialize(
        features_df.select(sample_key, "quality", "hashed", "statistics")
    )
    sizes = (
        examples.select("ticket", F.octet_length("hashed")).distinct().orderBy("ticket")
    )
    sizes = np.array(sizes.limit(config.max_rows).collect(), np.int64).reshape(-1, 2)
    selected_keys = sizes[np.cumsum(sizes[:, 1]) <= config.max_bytes, 0]
    is_selected = (
        F.col("ticket") <= int(selected_keys[-1])
        if len(selected_keys)
        else F.lit(False)
    )
    return examples.filter(is_selected).dropDuplicates(["ticket"])


def _fit(
    examples: list[dict], metadata_cols: tuple[str, ...], config: QualityTrainingConfig
) -> QualityModel:
    """Fit a model to in-memory examples. The result does not depend on their order."""
    examples = sorted(examples, key=lambda example: example["ticket"])
    rng = np.random.default_rng(config.seed)
    parameters = np.zeros(
        (NUM_HASHED_FEATURES + NUM_STRUCTURE_FEATURES, 1 + config.factors), np.float32
    )
    statistics = np.array(
        [row["statistics"] for row in examples] or [np.zeros(NUM_STRUCTURE_FEATURES)]
    )
    scale = np.maximum(statistics.std(axis=0), 0.01)
    model = QualityModel(
        metadata_cols, statistics.mean(axis=0), scale, np.zeros(1), parameters
    )
    batches = []
    n_batches = -(-len(examples) // config.batch_rows)
    for batch_index in range(n_batches):
        rows = examples[batch_index::n_batches]
        hashed = SparseRows.unpack([row["hashed"] for row in rows])
        matrix = model.design(Features(hashed, statistics[batch_index::n_batches]))
        batches.append((matrix, np.array([row["quality"] for row in rows])))
    if batches:
        parameters[:, 1:] = rng.normal(0, 0.05, parameters[:, 1:].shape)
        _optimize_with_adam(model, batches, config)
    return model


def _optimize_with_adam(
    model: QualityModel,
    batches: list[tuple[SparseRows, np.ndarray]],
    config: QualityTrainingConfig,
) -> None:
    """Minimise L2-regularised log loss in place, using Adam with linear learning rate decay."""
    params = model.bias, model.parameters
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step, (matrix, labels) in zip(range(1, config.steps + 1), cycle(batches)):
        step_size = config.learning_rate * (1 - (step - 1) / config.steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        gradients = _compute_gradients(model, matrix, labels, config.penalty)
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)


def _compute_gradients(
    model: QualityModel, matrix: SparseRows, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the gradients of the regularised mean loss with respect to the bias and parameters."""
    probabilities, latent_sums = model.predict(matrix)
    errors = (probabilities - labels) / len(labels)
    nnz_per_row = np.diff(matrix.bounds)
    weighted_errors = np.repeat(errors, nnz_per_row) * matrix.values

    def sum_by_feature(factor: np.ndarray | int) -> np.ndarray:
        return np.bincount(
            matrix.columns, weighted_errors * factor, len(model.parameters)
        )

    factors = [1, *np.repeat(latent_sums.T, nnz_per_row, axis=1)]
    gradient = np.array([sum_by_feature(factor) for factor in factors], np.float32).T
    gradient[:, 1:] -= model.parameters[:, 1:] * sum_by_feature(matrix.values)[:, None]
    return errors.sum(), penalty * model.parameters + gradient
