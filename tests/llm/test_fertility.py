"""Tests for text metrics against a brute-force reference, and for outlier filtering."""

import math
import os
import re
from collections import Counter

import pytest
import sentencepiece

from odowatch.llm.fertility import FertilityRules, apply_fertility_rules, measure_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_stats(text, model):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    tokens = [token for ids in model.encode(words or [""]) for token in ids]
    chunks = [tokens[start : start + 128] for start in range(0, len(tokens), 128)]
    entropy_bits = sum(
        n * math.log2(len(chunk) / n)
        for chunk in chunks
        for n in Counter(chunk).values()
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated_positions),
        "chars_per_token": sum(map(len, words)) / max(1, len(tokens)),
        "fallback_share": sum(map(model.is_byte, tokens)) / max(1, len(tokens)),
        "token_entropy": entropy_bits
        / max(1, sum(len(chunk) * math.log2(len(chunk)) for chunk in chunks)),
    }


def test_metrics_match_brute_force(spark):
    generator = TextGenerator(1, "de")
    passage = generator.text(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9)),
        f"{passage}\n \n \n<b>#1 & $2</b>\n{passage}\n{passage} \r\n{generator.text(300)}",
    ]
    model_path = os.path.join(
        os.environ["TOKENIZER_DIR"], FertilityRules.piece_vocabulary
    )
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    actual = collect_by_id(
        measure_texts(documents(spark, enumerate(texts)).coalesce(2))
    )
    for doc_id, text in enumerate(texts):
        expected = brute_force_stats(text, model)
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected, abs=1e-6
        )
    assert [actual[doc_id]["script"] for doc_id in (0, 3, 4)] == [
        "None",
        "Latin",
        "None",
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_computes_outlier_bounds_per_language_and_script(spark):
    english = TextGenerator(2)
    russian = TextGenerator(2, "ru")
    clean_rows = [(english.text(150), "en") for _ in range(30)]
    clean_rows += [(russian.text(150), None) for _ in range(30)]
    # Synthetic low-quality text: random strings, a corrupt encoding and a heavily duplicated list.
    noise_text = " ".join(english.random.randbytes(4).hex() for _ in range(150))
    words = enumerate(english.words(150))
    corrupt_text = " ".join(word + chr(0xE000 + n) * (n % 4 == 0) for n, word in words)
    list_text = " | ".join(english.words(150))
    rows = [(n, *row) for n, row in enumerate(clean_rows)]
    rows += [
        (-1, noise_text, "en"),
        (-2, corrupt_text, "en"),
        *[(-3, list_text, "en")] * 100,
    ]
    rows += [
        (-4, english.text(19), "en"),
        (-5, f"{english.text(30)} " * 2, "en"),
        (None, None),
    ]
    conflicting_columns = "kept", "script", "language", "quartiles"
    docs = with_conflicting_columns(
        documents(spark, rows).coalesce(2), *conflicting_columns
    )
    result = apply_fertility_rules(docs, "lang")
    actual = collect_by_id(result)
    assert collect_sorted_rows(result.filter("kept").select("doc_id")) == [
        (n,) for n in range(60)
    ]
    assert "chars_per_token" in actual[-1]["outside"]
    assert "fallback_share" in actual[-2]["outside"]
    assert "token_entropy" in actual[-3]["outside"]
    assert all(actual[doc_id]["base_failed"] for doc_id in (-4, -5, None))
    assert result.count() == len(rows)


def test_bounds_are_robust_to_one_third_distinct_outliers(spark):
    generator = TextGenerator(3)
    # Synthetic outliers, all distinct: random strings in one group and lists in the other.
    noise_texts = [
        " ".join(generator.random.randbytes(4).hex() for _ in range(150))
        for _ in range(50)
    ]
    list_texts = [" | ".join(generator.words(150)) for _ in range(50)]
    rows = [(n, generator.text(150), "en" if n % 2 else None) for n in range(200)]
    rows += [(-1, text, "en") for text in noise_texts] + [
        (-2, text, None) for text in list_texts
    ]
    rows += [(200, generator.text(150), "alone")]
    result = apply_fertility_rules(documents(spark, rows).coalesce(2), "lang")
    assert result.filter("base_failed").isEmpty()
    assert collect_sorted_rows(result.filter("kept").select("doc_id")) == [
        (n,) for n in range(201)
    ]
