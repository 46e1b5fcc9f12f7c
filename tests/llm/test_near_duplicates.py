"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from odowatch.llm import near_duplicates
from odowatch.llm.arrays import GOLDEN_GAMMA, splitmix64
from odowatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from odowatch.llm.superminhash import EMPTY_SLOT, compute_signatures
from odowatch.llm.union_find import find_roots
from odowatch.workspace import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_groups(texts, shingle_size):
    shingles = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(shingles)))
    for i, j in combinations(range(len(shingles)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def test_early_termination_preserves_signatures():
    def compute_reference_signature(elements, size):
        signature = [int(EMPTY_SLOT)] * size
        for element in elements:
            permutation = list(range(size))
            draws = splitmix64(
                element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            )
            for rank, bits in enumerate(draws.tolist()):
                swap_index = rank + ((bits >> 32) * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | bits & 0xFFFFFFFF
                )
        return signature

    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (0, 1, 2, 9, 40, 400)]
    assert compute_signatures(sets, 32).tolist() == [
        compute_reference_signature(members, 32) for members in sets
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**64, (2000, 40), np.uint64)
    left = compute_signatures(list(elements[:, :30]), 128)
    right = compute_signatures(list(elements[:, 10:]), 128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


@pytest.mark.usefixtures("without_broadcasts")
def test_finds_roots_of_shuffled_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    with scratch_tables(spark) as store:
        roots = collect_sorted_rows(
            find_roots(table(spark, "node long, peer long", edges), store)
        )
    star_roots = [(node, 1000) for node in (*range(1001, 1300), 2000)]
    assert roots == [(node, -100) for node in range(-99, 200)] + star_roots


@pytest.mark.usefixtures("without_broadcasts")
def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    generator = TextGenerator(2)
    base = generator.text(100)
    template = generator.text(80)
    chain = [generator.text(100)]
    for _ in range(30):
        chain.append(generator.edited(chain[-1], 2))
    distinct_words = [f"w{n}" for n in range(103)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generator.edited(base, 1 + n % 4) for n in range(150)),
        *(f"{template} {generator.text(n % 40)}" for n in range(150)),
        *chain,
        *(" ".join(distinct_words[:size]) for size in (103, 83, 66)),
        *("Two Words", "two\n WORDS", "two words x", "É a b c d", "é a b c d"),
    ]
    generator.random.shuffle(texts)
    result = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_rows(result) == brute_force_groups(texts, 4)


def test_deduplication_keeps_one_row_per_group(spark):
    generator = TextGenerator(3)
    first, second, third = (generator.text(200) for _ in range(3))
    rows = [
        (None, first),
        (5, generator.edited(first, 1)),
        *[(7, second)] * 3,
        (7, third),
        (8, third),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, None), (2, "")]), "leads", "node", "document"
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(1, None), (2, ""), rows[1], *sorted([(7, second), (7, third)])]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        deduplicated_df, "leads", "node", "document"
    )


def test_union_find_does_not_need_second_python_worker(spark, monkeypatch):
    plans = []

    def find_roots_spy(edges, store):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return find_roots(edges, store)

    monkeypatch.setattr(near_duplicates, "find_roots", find_roots_spy)
    texts = ["a b c", "A B C", "d"]
    docs = documents(spark, enumerate(texts))
    assert collect_sorted_rows(group_near_duplicates(docs)) == brute_force_groups(
        texts, 5
    )
    (plan,) = plans
    assert "Arrow" not in plan
