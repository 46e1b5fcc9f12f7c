"""Batch text encoding with pretrained tokenizers.

Most pieces in a corpus are repeats, so each worker keeps a bounded cache of token ids by piece
and calls the tokenizer only on cache misses.
"""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from odowatch.llm.arrays import lengths_to_offsets
from odowatch.llm.tasks import batch_slices_by_bytes
from odowatch.llm.words import TextBuffer, strings_from_offsets, hash_strings

FOLDER_VARIABLE = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20
REMEMBERED_BYTES = 16 * 2**20
PIECE_SLOTS = 2**22
# Every batch copies the cached ids once, so batches should not be much smaller.
ENCODING_BATCH_BYTES = 4 * 2**20

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pattern always splits before a space or newline that follows non-whitespace, and between a
# letter and one of these punctuation marks.
GAPS = " \n"
STOPS = ".,;:!?"

_ID_LISTS = pa.large_list(pa.uint32())


@dataclass(frozen=True)
class TokenBatch:
    """Flattened token ids for a batch. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


def broadcast_vocabulary(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast the contents of a vocabulary file, which only needs to exist on the driver."""
    if not (folder := folder or os.environ.get(FOLDER_VARIABLE)):
        raise ValueError(f"pass the folder that holds {name}, or set {FOLDER_VARIABLE}")
    path = Path(folder, name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes of a vocabulary"
        )
    return spark.sparkContext.broadcast(path.read_bytes())


class CachingPieceEncoder:
    """Caches token ids by piece and passes only deduplicated cache misses to ``encode``.

    Each piece is looked up by hash and compared with the cached text, so hash collisions cost time
    but never return wrong ids. Entries are never evicted, which favours common pieces.
    """

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        # Empty slots point to entry 0, a null sentinel that matches no piece.
        self._entries = np.zeros(PIECE_SLOTS, np.int32)
        self._known = pa.array([None], pa.large_string())
        self._ids = pa.array([[]], _ID_LISTS)

    def __call__(self, pieces: pa.Array, offsets: np.ndarray) -> TokenBatch:
        """Encode a batch in which text ``i`` consists of ``pieces[offsets[i]:offsets[i + 1]]``."""
        slots = hash_strings(pieces).view(np.int64) & (len(self._entries) - 1)
        entries = self._entries.take(slots)
        is_cached = pc.equal(self._known.take(entries), pieces).fill_null(False)
        misses = np.flatnonzero(~is_cached.to_numpy(zero_copy_only=False))
        dict_encoded = pieces.take(misses).dictionary_encode()
        entries[misses] = len(self._known) + dict_encoded.indices.to_numpy()
        new_pieces = dict_encoded.dictionary
        encoded = [
            self._encode(new_pieces[span].to_pylist())
            for span in batch_slices_by_bytes(new_pieces)
        ]
        ids = pa.concat_arrays([self._ids, *encoded])
        if self._known.nbytes + new_pieces.nbytes <= REMEMBERED_BYTES:
            self._known, self._ids = pa.concat_arrays([self._known, new_pieces]), ids
            to_insert = misses[self._entries[slots[misses]] == 0]
            self._entries[slots[to_insert]] = entries[to_insert]
        token_ids = ids.take(entries)
        return TokenBatch(
            token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[offsets]
        )


@lru_cache(maxsize=1)
def piece_model(content: bytes) -> tuple[CachingPieceEncoder, np.ndarray]:
    """Load a SentencePiece encoder and a mask of its byte-fallback and unknown token ids."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = [
        model.is_byte(token) or model.is_unknown(token) for token in range(len(model))
    ]
    encoder = CachingPieceEncoder(
        lambda pieces: pa.array(model.encode(pieces, num_threads=1), _ID_LISTS)
    )
    return encoder, np.array(is_fallback)


@lru_cache(maxsize=1)
def rank_model(content: bytes) -> CachingPieceEncoder:
    """Load an encoder from a tiktoken BPE ranks file."""
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return CachingPieceEncoder(
        lambda pieces: pa.array(map(model.encode_ordinary, pieces), _ID_LISTS)
    )


@lru_cache(maxsize=1)
def text_model(content: bytes) -> Callable[[list[str]], TokenBatch]:
    """Load a full-text encoder from a `tokenizers` file. It adds no special tokens."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_pretokenize = _splits_by_pattern(json.loads(content))

    def encode_pieces(pieces: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(pieces)
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )

    encoder = CachingPieceEncoder(encode_pieces)

    def encode(batch: list[str]) -> TokenBatch:
        if can_pretokenize:
            return encoder(*_pretokenize(batch))
        return encoder(pa.array(batch, pa.large_string()), np.arange(len(batch) + 1))

    return encode


def _splits_by_pattern(config: dict) -> bool:
    """Return whether `SPLIT_PATTERN` is applied first and no added token spans a delimiter."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or set(token["content"]) & set(GAPS + STOPS)
            for token in config["added_tokens"]
        )
    )


def _pretokenize(batch: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized pieces and return them with per-text offsets."""
    buffer = TextBuffer(["".join(batch)])
    letter, punct, _, space = range(1, 5)
    class_ids = buffer.classify(
        "[A-Za-z]", f"[{STOPS}]", r"[\s\p{Z}\p{C}]", f"[{GAPS}]"
    )
    previous, current = class_ids[:-1], class_ids[1:]
    is_split = (current == space) & (previous <= punct) | (current == punct) & (
        previous == letter
    )
    is_boundary = np.append(True, is_split)
    text_offsets = lengths_to_offsets([len(text.encode()) for text in batch])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return strings_from_offsets(buffer.raw, offsets), np.searchsorted(
        offsets, text_offsets
    )
