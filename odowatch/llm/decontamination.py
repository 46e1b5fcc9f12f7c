"""Detect benchmark items that have leaked into documents, verbatim or paraphrased.

Each document is split into overlapping windows. An item becomes a candidate when a window's latent
vector is similar to one of the item's passages. A shared n-gram also makes it a candidate, since
the latent space becomes less discriminative as the benchmark grows. The text around the window is
then aligned with the whole item and searched for the item's answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from odowatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    normalize_rows,
)
from odowatch.llm.columns import (
    attach,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from odowatch.llm.latent import (
    PASSAGE_TERMS,
    LatentSpace,
    split_passages,
    fit_latent_space,
)
from odowatch.llm.tasks import ROW_BYTES, batch_slices, make_text_udf
from odowatch.llm.words import Words, normalize_texts
from odowatch.operators.numbering import with_running_total
from odowatch.workspace import materialize, new_folder_path

# Maximum number of cosine similarities a task holds in memory at once.
MAX_COSINE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting an item in a document. Matching ignores case and punctuation.

    The *overlap* is the fraction of the item in its longest common subsequence with the text, by
    term count or by inverse-frequency weight, whichever is lower. A candidate is a leak if

    - its overlap reaches ``copy_overlap``, or
    - its overlap reaches ``paraphrase_overlap`` and ``answer_share`` of the answer's weight appears
      nearby in any order, or
    - it contains ``run_terms`` consecutive terms of the item.

    Every text that shares ``min_terms`` or ``run_terms`` consecutive terms with an item is a
    candidate, so no full copy or long quote is missed. Other texts must reach ``min_cosine``.

    Items with fewer than ``min_terms`` terms are skipped because they would match by chance. The
    benchmark is broadcast in blocks of ``block_bytes``, with one pass over the documents per block.
    """

    rank: int = 128
    min_cosine: float = 0.4
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.7
    run_terms: int = 13
    min_terms: int = 5
    block_bytes: int = 8 * 2**20


class OverlapMetrics(NamedTuple):
    """Measures of overlap between a benchmark item and a text span."""

    overlap: float
    answer_share: float
    longest_run: int


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``cosine`` and `OverlapMetrics` per document and leaked item.

    ``benchmark_df`` has ``item_id``, ``text`` and an optional column named by ``answer``. If an
    item has no answer, its last quarter is used instead. Null and empty texts never match.
    Duplicate documents count once, and duplicate items are reported under their smallest id.
    """
    leaks_df = _search_benchmark(docs_df, benchmark_df, answer, rules)
    return leaks_df.select(
        "document.doc_id", "item_id", "cosine", *OverlapMetrics._fields
    )


def mark_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``item_id`` and ``overlap`` of each row's top leak.

    The last two are null for clean rows. Leaks are ranked by overlap, then by smallest item id.
    """
    top_leak = F.min_by(
        F.struct("item_id", "overlap"), F.struct(-F.col("overlap"), "item_id")
    )
    leaks_df = (
        _search_benchmark(docs_df, benchmark_df, answer, rules)
        .groupBy("document")
        .agg(top_leak.alias("leak"))
    )
    leak_col = unique_column_name(docs_df, "leak")
    joined_df = attach(docs_df, document_key(), materialize(leaks_df), leak_col)
    result_struct = F.struct(
        F.isnotnull(leak_col).alias("contaminated"), f"{leak_col}.*"
    )
    return with_struct_fields(joined_df, result_struct).drop(leak_col)


def weighted_lcs(item: np.ndarray, weights: np.ndarray, text: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of ``item`` and ``text``."""
    best = np.zeros(len(text) + 1)
    for term, weight in zip(item, weights):
        best[1:] = np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + weight * (text == term))
        )
    return float(best[-1])


def longest_common_substring_length(item: np.ndarray, text: np.ndarray) -> int:
    """Return the length of the longest run of consecutive terms shared by both sequences."""
    run_lengths = np.zeros(len(text) + 1, np.int64)
    longest = 0
    for term in item:
        run_lengths[1:] = (run_lengths[:-1] + 1) * (text == term)
        longest = max(longest, int(run_lengths.max()))
    return longest


class _WeightedTerms:
    """Term hashes and weights for a batch of texts."""

    def __init__(self, terms: Words, space: LatentSpace):
        self.hashes = terms.hashes
        self.bounds = terms.bounds
        self.weights = space.weights(terms).astype(np.float64)

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[number], self.bounds[number + 1])
        return self.hashes[span], self.weights[span]


class _TermMembershipFilter:
    """A single-hash Bloom filter of (text, term) pairs: false positives, but no false negatives."""

    def __init__(self, text_ids: np.ndarray | int, hashes: np.ndarray):
        self._seen = np.zeros(2 ** (16 * len(hashes)).bit_length(), bool)
        self._seen[self._slots(text_ids, hashes)] = True

    def may_have(self, text_ids: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
        return self._seen[self._slots(text_ids, hashes)]

    def _slots(self, text_ids: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64) + text_ids) & (len(self._seen) - 1)


class _NgramIndex:
    """An index from the n-grams of benchmark items to the passages they start in.

    ``passage_ids`` gives the passage of each term, or -1 if its item is excluded from the search.
    """

    def __init__(self, terms: Words, passage_ids: np.ndarray, ngram_size: int):
        self._width = ngram_size
        starts, hashes = self._hashed(terms)
        eligible = np.flatnonzero(passage_ids[starts] >= 0)
        order = eligible[np.argsort(hashes[eligible])]
        self._hashes = hashes[order]
        self.passages = passage_ids[starts[order]]
        self._known = _TermMembershipFilter(0, self._hashes)

    def find(self, terms: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching n-gram's position, with its offset and count in ``passages``."""
        starts, hashes = self._hashed(terms)
        candidates = np.flatnonzero(self._known.may_have(0, hashes))
        offsets = self._hashes.searchsorted(hashes[candidates])
        counts = self._hashes.searchsorted(hashes[candidates], side="right") - offsets
        is_match = counts > 0
        return starts[candidates[is_match]], offsets[is_match], counts[is_match]

    def _hashed(self, terms: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each n-gram that does not cross a text boundary."""
        end_text_ids = terms.owners[self._width - 1 :]
        hashes = terms.hashes[: len(end_text_ids)].copy()
        for offset in range(1, self._width):
            hashes *= GOLDEN_GAMMA
            hashes += terms.hashes[offset : offset + len(hashes)]
        starts = np.flatnonzero(terms.owners[: len(hashes)] == end_text_ids)
        return starts, hashes[starts]


class _Candidates(NamedTuple):
    """Candidate (text, item) pairs, each with a term span from ``firsts`` up to ``ends``."""

    texts: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    cosines: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "_Candidates":
        return _Candidates(*(values[selection] for values in self))


class _ItemIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, items: list[Row], space: LatentSpace, rules: LeakRules):
        self.space, self.rules = space, rules
        self.item_ids = [item.item_id for item in items]
        terms = normalize_texts([item.text for item in items]).terms()
        self.items = _WeightedTerms(terms, space)
        self.answers = _WeightedTerms(
            normalize_texts([item.answer for item in items]).terms(), space
        )
        self.lengths = terms.counts
        self.reach = (terms.counts + np.diff(self.answers.bounds)) * 5 // 4
        passages = split_passages(terms)
        is_eligible = terms.counts[passages.owners] >= rules.min_terms
        self.vectors = normalize_rows(space.project(passages))[is_eligible]
        self.owners = passages.owners[is_eligible]
        passage_ids = np.where(
            is_eligible, np.cumsum(is_eligible, dtype=np.int32) - 1, -1
        )
        ngram_size = max(1, min(rules.min_terms, rules.run_terms))
        self.phrases = _NgramIndex(
            terms, passage_ids[offsets_to_segment_ids(passages.edges)], ngram_size
        )

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """Return the leaks in each text, with metrics from the first window that confirms each."""
        terms = normalize_texts(texts).terms()
        leaks = [{} for _ in texts]
        for text_id, item_idx, start, end, cosine in self._hopeful(terms):
            if item_idx in leaks[text_id]:
                continue
            if metrics := self._confirm(item_idx, terms.hashes[start:end]):
                leaks[text_id][item_idx] = (
                    self.item_ids[item_idx],
                    min(cosine, 1.0),
                    *metrics,
                )
        return [list(text_leaks.values()) for text_leaks in leaks]

    def _candidates(self, terms: Words) -> Iterator[_Candidates]:
        """Yield bounded batches of spans around windows matching a passage by cosine or n-gram."""
        half_windows = split_passages(terms, PASSAGE_TERMS // 2)
        vectors = self.space.project(half_windows)
        has_next = np.diff(half_windows.owners, append=-1) == 0
        vectors[:-1] += vectors[1:] * has_next[:-1, None]
        window_starts = np.flatnonzero(
            has_next | (np.diff(half_windows.owners, prepend=-1) != 0)
        )
        positions, offsets, counts = self.phrases.find(terms)
        hit_windows = (
            half_windows.edges[window_starts].searchsorted(positions, side="right") - 1
        )
        step = max(1, MAX_COSINE_BATCH_SIZE // max(1, len(self.vectors)))
        for start in range(0, len(window_starts), step):
            cosines = (
                normalize_rows(vectors[window_starts[start : start + step]])
                @ self.vectors.T
            )
            is_match = cosines >= self.rules.min_cosine
            hits = np.arange(*hit_windows.searchsorted([start, start + step]))
            for hit_slice in batch_slices(counts[hits], MAX_COSINE_BATCH_SIZE):
                batch = hits[hit_slice]
                hit_ids, entries = expand_ranges(offsets[batch], counts[batch])
                is_match[
                    hit_windows[batch][hit_ids] - start, self.phrases.passages[entries]
                ] = True
            rows, passage_ids = np.unravel_index(
                np.flatnonzero(is_match), cosines.shape
            )
            windows = window_starts[start + rows]
            text_ids = half_windows.owners[windows]
            items = self.owners[passage_ids]
            window_ends = half_windows.edges[windows + 1 + has_next[windows]]
            starts = np.maximum(
                terms.bounds[text_ids], half_windows.edges[windows] - self.reach[items]
            )
            ends = np.minimum(
                terms.bounds[text_ids + 1], window_ends + self.reach[items]
            )
            candidates = _Candidates(
                text_ids, items, starts, ends, cosines[rows, passage_ids]
            )
            yield from map(
                candidates.only,
                batch_slices(
                    self.lengths[items] + ends - starts, MAX_COSINE_BATCH_SIZE
                ),
            )

    def _hopeful(self, terms: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield candidates that pass the term prefilter on the full text and then on their span."""
        text_filter = _TermMembershipFilter(terms.owners, terms.hashes)
        for batch in self._candidates(terms):
            batch = batch.only(self._may_hold(text_filter, batch.texts, batch.items))
            if len(batch.items):
                span_ids, positions = expand_ranges(
                    batch.firsts, batch.ends - batch.firsts
                )
                span_filter = _TermMembershipFilter(span_ids, terms.hashes[positions])
                batch = batch.only(
                    self._may_hold(
                        span_filter, np.arange(len(batch.items)), batch.items
                    )
                )
                yield from zip(*(values.tolist() for values in batch))

    def _may_hold(
        self,
        term_filter: _TermMembershipFilter,
        text_ids: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return a mask that is False where a text has too few item terms to satisfy any rule."""
        pair_ids, positions = expand_ranges(
            self.items.bounds[items], self.lengths[items]
        )
        present = term_filter.may_have(text_ids[pair_ids], self.items.hashes[positions])
        margins = self.items.weights[positions] * (
            present - self.rules.paraphrase_overlap
        )
        mask = np.bincount(pair_ids, margins) > -1e-9
        prefix_sums = lengths_to_offsets(present)
        n = self.rules.run_terms
        mask[pair_ids[np.flatnonzero(prefix_sums[n:] - prefix_sums[:-n] == n)]] = True
        return mask

    def _confirm(self, item_idx: int, text: np.ndarray) -> OverlapMetrics | None:
        """Return the metrics for a leak, or None. Most candidates fail early on missing terms."""
        rules = self.rules
        terms, weights = self.items[item_idx]
        present = _is_in(terms, text)
        if weights @ present < rules.paraphrase_overlap * weights.sum():
            if bytes([True]) * rules.run_terms not in present.tobytes():
                return None
        overlap = min(
            weighted_lcs(terms[present], weighting[present], text) / weighting.sum()
            for weighting in (weights, np.ones(len(terms)))
        )
        answer, answer_weights = self.answers[item_idx]
        if not len(answer):
            suffix_length = math.ceil(len(terms) / 4)
            answer = terms[-suffix_length:]
            answer_weights = weights[-suffix_length:]
        answer_share = answer_weights @ _is_in(answer, text) / answer_weights.sum()
        longest_run = longest_common_substring_length(terms, text)
        is_paraphrase = (
            overlap >= rules.paraphrase_overlap and answer_share >= rules.answer_share
        )
        if (
            overlap >= rules.copy_overlap
            or is_paraphrase
            or longest_run >= rules.run_terms
        ):
            return OverlapMetrics(overlap, answer_share, longest_run)
        return None


def _is_in(terms: np.ndarray, text: np.ndarray) -> np.ndarray:
    sorted_text = np.sort(text)
    return sorted_text.take(sorted_text.searchsorted(terms), mode="clip") == terms


def _search_benchmark(
    docs_df: DataFrame, benchmark_df: DataFrame, answer: str | None, rules: LeakRules
) -> DataFrame:
    """Return the distinct leaks for each ``document``."""
    spark = docs_df.sparkSession
    items_df = _split_items_into_blocks(benchmark_df, answer, rules.block_bytes)
    space = fit_latent_space(docs_df, items_df, rules.rank)
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    metrics_schema = "overlap double, answer_share double, longest_run long"
    leak_schema = f"item_id {id_type}, cosine double, {metrics_schema}"
    output_path = new_folder_path(spark, "leaks")
    (last_block,) = items_df.agg(F.max("block")).first()
    for block in range((last_block or 0) + 1):
        block_items = items_df.filter(F.col("block") == block).collect()
        leaks_df = _search_block(
            docs_df, _ItemIndex(block_items, space, rules), leak_schema
        )
        leaks_df.write.parquet(output_path, mode="append")
    return spark.read.parquet(output_path).distinct()


def _split_items_into_blocks(
    benchmark_df: DataFrame, answer: str | None, block_bytes: int
) -> DataFrame:
    """Deduplicate items and assign blocks that exceed ``block_bytes`` by less than one item."""
    answer_expr = (
        F.coalesce(F.col(answer).cast("string"), F.lit("")) if answer else F.lit("")
    )
    items_df = (
        benchmark_df.filter(F.isnotnull("text"))
        .groupBy("text", answer_expr.alias("answer"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn(
            "size", F.octet_length("text") + F.octet_length("answer") + ROW_BYTES
        )
    )
    block = F.floor((F.col("running_size") - F.col("size")) / block_bytes)
    return with_running_total(items_df.orderBy("text", "answer"), "size").withColumn(
        "block", block
    )


def _search_block(docs_df: DataFrame, index: _ItemIndex, leak_schema: str) -> DataFrame:
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(index)

    def search(texts: list[str]) -> dict[str, list]:
        return {"leaks": broadcast_index.value.search(texts)}

    result = make_text_udf(
        docs_df.sparkSession, search, f"leaks array<struct<{leak_schema}>>"
    )("text")
    return docs_df.select(document_key().alias("document"), F.inline(result["leaks"]))
