"""Latent semantic analysis of passages using a distributed randomized SVD.

The matrix has one unit-length TF-IDF row per passage, built with signed feature hashing, and is
never materialized. Each pass over the texts multiplies its Gram matrix by a thin basis (Halko,
Martinsson and Tropp, 2011). Only that fixed-size product is collected from the executors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from odowatch.llm.arrays import SparseRows, lengths_to_offsets, offsets_to_segment_ids
from odowatch.llm.tasks import decode_strings, sum_arrays
from odowatch.llm.words import Words, normalize_texts

PASSAGE_TERMS = 32
# Frequencies are counted per term hash bucket; many buckets map to each feature column.
TERM_BUCKETS = 2**20
NUM_FEATURES = 2**13
OVERSAMPLING = 8
# IDF smoothing: terms in a smaller fraction of passages get similar weights at any corpus size.
RARE_SHARE = 1e-3


@dataclass(frozen=True)
class Passages:
    """Texts split into evenly sized passages. Passage ``i`` spans terms ``edges[i]:edges[i + 1]``."""

    owners: np.ndarray
    edges: np.ndarray
    counts: SparseRows


def split_passages(terms: Words, max_terms: int = PASSAGE_TERMS) -> Passages:
    """Split each text into the fewest possible passages of at most ``max_terms`` terms."""
    passages_per_text = -(-terms.counts // max_terms)
    passage_offsets = lengths_to_offsets(passages_per_text)
    text_ids = offsets_to_segment_ids(passage_offsets)
    term_offsets = (
        (np.arange(len(text_ids)) - passage_offsets[text_ids])
        * terms.counts[text_ids]
        // passages_per_text[text_ids]
    )
    bounds = np.append(terms.bounds[text_ids] + term_offsets, terms.bounds[-1])
    counts = SparseRows.counting(
        offsets_to_segment_ids(bounds), _buckets(terms), len(text_ids), TERM_BUCKETS
    )
    return Passages(text_ids, bounds, counts)


@dataclass(frozen=True)
class LatentSpace:
    """IDF weights per term bucket and a basis of the leading right singular vectors."""

    idf: np.ndarray
    basis: np.ndarray

    def weights(self, terms: Words) -> np.ndarray:
        """Return the IDF weight of each term."""
        return self.idf[_buckets(terms)]

    def project(self, passages: Passages) -> np.ndarray:
        """Return one vector per passage. Sum adjacent vectors to embed the combined span."""
        return _tf_idf(passages, self.idf) @ self.basis


def fit_latent_space(
    corpus: DataFrame,
    reference: DataFrame,
    rank: int = 128,
    passes: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space to all passages in the ``text`` columns of ``corpus`` and ``reference``.

    Both inputs get equal total weight, so a small reference set, such as a benchmark, retains its
    own components at any corpus size. The random basis is warm-started with a cheap pass over the
    reference set. The corpus is then scanned once per pass, in addition to one scan for the IDF.

    Components common to many reference passages, such as their language or a template, are not
    discriminative, so they are scaled down to the singular value of a typical component.
    """
    sc = corpus.sparkSession.sparkContext
    corpus = corpus.select("text")
    reference = reference.select("text")
    idf_bc = sc.broadcast(_inverse_frequencies(corpus.union(reference)))
    random_basis = np.random.default_rng(seed).standard_normal(
        (NUM_FEATURES, rank + OVERSAMPLING)
    )
    product = _gram_product(reference, idf_bc, random_basis)[0] + 1e-9 * random_basis
    for _ in range(passes):
        basis = np.linalg.qr(product).Q
        reference_product, n_reference_passages = _gram_product(
            reference, idf_bc, basis
        )
        product = reference_product + _gram_product(corpus, idf_bc, basis)[0]
    components = np.linalg.svd(_gram_root(basis, product), full_matrices=False).U[
        :, :rank
    ]
    rotation, singular_values, _ = np.linalg.svd(
        components.T @ _gram_root(basis, reference_product), full_matrices=False
    )
    damping_threshold = max(np.median(singular_values), n_reference_passages**-0.5)
    damped_basis = (
        components
        @ rotation
        * (damping_threshold / np.maximum(singular_values, damping_threshold))
    )
    return LatentSpace(idf_bc.value, damped_basis.astype(np.float32))


def _buckets(terms: Words) -> np.ndarray:
    return terms.hashes.astype(np.uint32) & (TERM_BUCKETS - 1)


def _tf_idf(passages: Passages, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with TF saturating at 2. Signed hashing makes collisions cancel on average."""
    counts = passages.counts
    signs = (counts.columns & NUM_FEATURES).astype(np.float32) * (2 / NUM_FEATURES) - 1
    values = 2 * counts.values / (1 + counts.values) * idf.take(counts.columns) * signs
    return SparseRows(counts.bounds, counts.columns & (NUM_FEATURES - 1), values)


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    def count_frequencies(batch: pa.Array) -> np.ndarray:
        counts = split_passages(normalize_texts(decode_strings(batch)).terms()).counts
        frequencies = np.bincount(counts.columns, minlength=TERM_BUCKETS + 1)
        frequencies[-1] = len(counts)
        return frequencies

    totals = sum_arrays(texts, count_frequencies, TERM_BUCKETS + 1, np.int64)
    passage_fractions = (totals[:-1] + 1) / (totals[-1] + 1)
    return np.log1p(1 / (passage_fractions + RARE_SHARE)).astype(np.float32)


def _gram_product(
    texts: DataFrame, idf_bc: Broadcast, basis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return ``A.T @ A @ basis / len(A)`` and ``len(A)``, where ``A`` is the passage matrix."""
    basis_bc = texts.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis, np.float32)
    )
    n_components = basis.shape[1]

    def multiply_batch(batch: pa.Array) -> np.ndarray:
        matrix = _tf_idf(
            split_passages(normalize_texts(decode_strings(batch)).terms()), idf_bc.value
        ).normalised()
        product = matrix.transposed(NUM_FEATURES) @ (matrix @ basis_bc.value)
        return np.vstack([product, np.full(n_components, len(matrix), np.float32)])

    totals = sum_arrays(
        texts, multiply_batch, (NUM_FEATURES + 1, n_components), np.float32
    ).astype(np.float64)
    basis_bc.unpersist()
    n_passages = max(1, totals[-1, 0])
    return totals[:-1] / n_passages, n_passages


def _gram_root(basis: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Return ``R`` such that ``R @ R.T`` approximates a Gram matrix ``G``, given ``G @ basis``.

    Uses the Nyström approximation, which avoids another pass over the data.
    """
    shifted = product + 1e-6 * basis
    core = basis.T @ shifted
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    return shifted @ eigenvectors / np.sqrt(np.abs(eigenvalues))
