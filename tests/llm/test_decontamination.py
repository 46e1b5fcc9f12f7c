"""Decontamination tests: approximate vs. exact SVD, and detection of injected benchmark leaks."""

from functools import cache

import numpy as np
import pytest

from odowatch.llm import latent
from odowatch.llm.arrays import offsets_to_segment_ids, normalize_rows
from odowatch.llm.decontamination import (
    LeakRules,
    find_leaks,
    weighted_lcs,
    longest_common_substring_length,
    mark_contaminated,
)
from odowatch.llm.words import normalize_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def test_alignment_scores_match_reference():
    rng = np.random.default_rng(0)
    item = rng.integers(0, 4, 20)
    weights = rng.random(20)
    text = rng.integers(0, 4, 30)

    @cache
    def reference_lcs(i, j):
        if not i or not j:
            return 0
        match_weight = weights[i - 1] if item[i - 1] == text[j - 1] else 0
        return max(
            reference_lcs(i - 1, j),
            reference_lcs(i, j - 1),
            reference_lcs(i - 1, j - 1) + match_weight,
        )

    assert weighted_lcs(item, weights, text) == pytest.approx(reference_lcs(20, 30))
    assert (
        longest_common_substring_length(
            np.array([1, 2, 3, 4, 9]), np.array([3, 4, 2, 3, 4, 1, 9])
        )
        == 3
    )


def test_latent_basis_captures_nearly_as_much_energy_as_exact_svd(spark):
    topics = [TextGenerator(seed).text(30) for seed in range(12)]
    generator = TextGenerator(99)
    corpus = [generator.edited(topics[n % 6], 3) for n in range(120)]
    focus_texts = topics[6:]
    space = latent.fit_latent_space(
        documents(spark, enumerate(corpus)),
        documents(spark, enumerate(focus_texts)),
        rank=12,
        passes=2,
    )

    def build_tf_idf_matrix(texts):
        sparse = latent._tf_idf(
            latent.split_passages(normalize_texts(texts).terms()), space.idf
        ).normalised()
        dense = np.zeros((len(sparse), latent.NUM_FEATURES))
        np.add.at(
            dense,
            (offsets_to_segment_ids(sparse.bounds), sparse.columns),
            sparse.values,
        )
        return dense / np.sqrt(len(sparse))

    passage_matrix = np.vstack(
        [build_tf_idf_matrix(corpus), build_tf_idf_matrix(focus_texts)]
    )
    exact_energy = (np.linalg.svd(passage_matrix, compute_uv=False)[:12] ** 2).sum()
    components = normalize_rows(space.basis.T)
    assert np.allclose(components @ components.T, np.eye(12), atol=1e-4)
    assert ((passage_matrix @ components.T) ** 2).sum() >= 0.99 * exact_energy


@pytest.mark.usefixtures("without_broadcasts")
def test_detects_copies_and_paraphrases_at_any_offset(spark):
    generator = TextGenerator(1)
    items = [generator.text(15 + n % 60) for n in range(300)]
    transforms = [
        lambda item: item,
        lambda item: "!! ".join(item.upper().split()),
        lambda item: generator.edited(item, len(item.split()) // 8),
    ]
    contaminated_texts = [
        f"{generator.text(n % 70)} {transforms[n % 3](item)} {generator.text(n % 45)}"
        for n, item in enumerate(items)
    ]
    contaminated_texts[0] = f"{generator.text(100_000)} {items[0]}"
    docs_df = documents(
        spark,
        enumerate([*contaminated_texts, *(generator.text(300) for _ in range(300))]),
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    leaks_df = find_leaks(docs_df, benchmark_df, rules=LeakRules(block_bytes=80_000))
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == [
        (n, n) for n in range(300)
    ]


def test_detects_leaks_despite_high_document_frequency_or_repeated_words(spark):
    generator = TextGenerator(4)
    items = [generator.text(15) for _ in range(150)]
    duplicate_text = f"{generator.text(40)} {items[0]} {generator.text(41)}"
    texts = [duplicate_text] * 300
    texts += [
        f"{generator.text(n % 50)} {items[1]} {generator.text(30)}" for n in range(300)
    ]
    texts += [
        f"{'loop ' * 41}{items[2]}{' again' * 40}",
        *(generator.text(100) for _ in range(300)),
    ]
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == [
        (n, n // 300) for n in range(601)
    ]


def test_detects_all_quotes_and_short_items_in_large_benchmark(spark):
    generator = TextGenerator(5)
    items = [generator.words(5 + n % 8) for n in range(200)] + [
        generator.words(60) for _ in range(4800)
    ]
    quotes = items[:200] + [
        item[n % 48 :][:13] for n, item in enumerate(items[200:400])
    ]
    texts = [
        " ".join([*generator.words(n % 70), *quote, *generator.words(n % 45)])
        for n, quote in enumerate(quotes)
    ]
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [*enumerate(map(" ".join, items)), (-1, "an th")]
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    detected_pairs = set(collect_sorted_rows(leaks_df.select("doc_id", "item_id")))
    assert [n for n in range(400) if (n, n) not in detected_pairs] == []
    assert all(item_id >= 0 for _, item_id in detected_pairs)


def test_shared_quote_matches_every_containing_item_regardless_of_cosine(spark):
    generator = TextGenerator(6)
    quote = generator.words(13)
    items = [
        " ".join([*generator.words(20 + n), *quote, *generator.words(40)])
        for n in range(20)
    ]
    texts = [" ".join(words) for words in (quote, quote[:12], quote[12:], quote * 500)]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    leaks_df = find_leaks(
        docs_df.coalesce(1), benchmark_df, rules=LeakRules(min_cosine=2)
    )
    expected = [(doc_id, item_id) for doc_id in (0, 3) for item_id in range(20)]
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == expected


def test_loose_paraphrase_requires_answer_match_but_long_quote_does_not(spark):
    # A synthetic question, paraphrased once with its answer and once without.
    question = "which copper bridge spans the northern gorge beside the ruined abbey of Velmora today"
    paraphrase = "what copper bridge crosses the northern gorge near the old abbey of Velmora now"
    generator = TextGenerator(2)
    essay = generator.words(80)
    snippets = (
        f"{paraphrase}? The Tarn Viaduct.",
        paraphrase,
        " ".join(essay[20:45]),
        " ".join(essay[:8]),
    )
    texts = [
        f"{generator.text(50)} {snippet} {generator.text(50)}" for snippet in snippets
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(7, question, "Tarn viaduct"), (8, " ".join(essay))]
    )
    leaks_df = find_leaks(docs_df, benchmark_df, answer="answer")
    assert collect_sorted_rows(leaks_df.select("doc_id", "item_id")) == [(0, 7), (2, 8)]


def test_handles_edge_case_rows_duplicates_and_conflicting_columns(spark):
    item = TextGenerator(3).text(20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item),
        *[(50, item)] * 2,
        (50, "same id, clean text"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "item_id", "leak", "document"
    )
    items = [(1, None), (2, ""), (3, "x"), (5, item), (4, item), (None, item)]
    marked_df = mark_contaminated(docs_df, table(spark, BENCHMARK_SCHEMA, items))
    leaks_df = marked_df.filter("contaminated").select("doc_id", "item_id")
    assert collect_sorted_rows(leaks_df) == [(None, 4), (50, 4), (50, 4)]
    assert marked_df.count() == len(rows) and preserves_conflicting_columns(
        marked_df, "leak", "document"
    )
    assert (
        mark_contaminated(docs_df, table(spark, BENCHMARK_SCHEMA, []))
        .filter("contaminated")
        .isEmpty()
    )
