"""Tests for token files: binary encoding, token ID parity and the write/read round trip."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from odowatch.llm import token_format, vocabularies
from odowatch.llm.queries import TOKENIZER_FILE
from odowatch.llm.token_files import read_token_files, write_token_files
from odowatch.llm.token_format import TokenFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PIECES = [
    *" \n\t\r\u00a0\x85\x1c\u2003\u200b.,!'sdA7é好😀",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def vocabulary(request):
    tokenizer_bytes = Path(os.environ["TOKENIZER_DIR"], request.param).read_bytes()
    return tokenizer_bytes, Tokenizer.from_buffer(tokenizer_bytes)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_pretokenization_and_caching_preserve_token_ids(vocabulary, texts):
    tokenizer_bytes, tokenizer = vocabulary
    tokens = vocabularies.text_model(tokenizer_bytes)(texts)
    actual = [ids.tolist() for ids in np.split(tokens.ids, tokens.bounds[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_overflow_preserves_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", 500)
    tokenizer_bytes, tokenizer = vocabulary
    encode = vocabularies.text_model.__wrapped__(tokenizer_bytes)
    generator = TextGenerator(1)
    for text in map(generator.text, (5, 500, 5, 500)):
        assert (
            encode([text]).ids.tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_hash_collisions_preserve_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(vocabularies, "PIECE_SLOTS", 4)
    tokenizer_bytes, tokenizer = vocabulary
    encode = vocabularies.text_model.__wrapped__(tokenizer_bytes)
    generator = TextGenerator(2)
    for text in ["", *map(generator.text, (500, 500)), ""]:
        assert (
            encode([text]).ids.tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_cached_pieces_are_not_reencoded():
    encoded_pieces = []

    def encode(pieces):
        encoded_pieces.extend(pieces)
        return pa.array(
            [list(piece.encode()) for piece in pieces], pa.large_list(pa.uint32())
        )

    encoder = vocabularies.CachingPieceEncoder(encode)
    for pieces in [], ["a", "bc", "a"], ["bc", "", "d", "a"]:
        tokens = encoder(
            pa.array(pieces, pa.large_string()), np.array([0, len(pieces)])
        )
        assert tokens.ids.tolist() == list("".join(pieces).encode())
    assert encoded_pieces == ["a", "bc", "", "d"]


def test_encodes_ranks_with_minimum_byte_width():
    ranks = np.array([255, 256, 65_536, 2**32 - 1, 7], np.uint32)
    (control,), (data,) = token_format.encode(ranks, np.array([5]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes.fromhex("ff 0001 000001 ffffffff 07 00 00 00")
    decoded = token_format.decode(
        np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8)
    )
    assert decoded[:5].tolist() == ranks.tolist()


@pytest.mark.usefixtures("without_broadcasts")
def test_round_trip_preserves_all_rows_in_order(spark, tmp_path):
    generator = TextGenerator(2)
    output_dir = tmp_path / "token files"
    rows = [(None, "no id"), *((n - 4, text) for n, text in enumerate(EDGE_CASE_TEXTS))]
    rows += [(50, "repeated")] * 40 + [
        (2**40 + n, generator.text(n)) for n in range(200)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows[::-1]).coalesce(2), "ids", "row", "n_tokens"
    )
    write_token_files(docs, str(output_dir), TOKENIZER_FILE, 70_000, file_bytes=8000)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected, token_counts = [], Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected.append(
            (token_counts.total(), doc_id, len(ids), np.array(ids, "<u4").tobytes())
        )
        token_counts.update(ids)
    part_files = sorted(output_dir.glob("*.svb"))
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "part-00000000-000000-lost.svb").write_bytes(
        part_files[0].read_bytes()[:-9]
    )
    result = read_token_files(spark, str(output_dir)).select(
        "start", "doc_id", "n_tokens", "ids"
    )
    assert collect_sorted_rows(result) == expected

    assert len(part_files) > 3
    ids_by_rank = sorted(token_counts, key=lambda token: (-token_counts[token], token))
    assert (
        TokenFile.parse(part_files[-1].read_bytes()).ids_by_rank.tolist() == ids_by_rank
    )
    with pytest.raises(ValueError, match="not as long"):
        TokenFile.parse(part_files[0].read_bytes()[:-1])
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), TOKENIZER_FILE, 2)
