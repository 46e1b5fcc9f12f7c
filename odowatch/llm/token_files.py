"""Write a corpus to binary token files sorted by ``doc_id``, and read it back.

Each task attempt writes its own uniquely named files. The manifest is written last and lists only
the files from attempts that Spark committed, so a lost executor at worst leaves orphaned files that
are never read. The output folder must be on a file system that PyArrow supports.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odowatch.llm import token_format
from odowatch.llm.arrays import lengths_to_offsets
from odowatch.llm.tasks import (
    BATCH_BYTES,
    Batches,
    batch_slices_by_bytes,
    map_batches,
    batch_slices,
    sum_arrays,
    make_text_udf,
)
from odowatch.llm.token_format import TokenFile
from odowatch.llm.vocabularies import (
    ENCODING_BATCH_BYTES,
    broadcast_vocabulary,
    text_model,
)
from odowatch.operators.numbering import with_running_total
from odowatch.sources import files
from odowatch.workspace import scratch_tables

MANIFEST = "manifest.parquet"
FILE_BYTES = 32 * 2**20

_ENCODED_SCHEMA = (
    "doc_id long, text_hash long, row long, n_tokens long, control binary, data binary"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    tokenizer_folder: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each full text, append ``eos_token_id``, and write the IDs using `token_format`.

    Token IDs are ranked by corpus-wide frequency, with ties broken by ascending ID. Files roll over
    at about ``file_bytes``, always on a document boundary. Null text is treated as empty, and
    duplicate rows are preserved. Null document IDs sort first, and rows with the same ``doc_id``
    are ordered by text hash. Empty input produces an empty manifest. Raises ``FileExistsError`` if
    the folder already contains a manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files")
    vocabulary = broadcast_vocabulary(spark, tokenizer_file, tokenizer_folder)
    max_token_id = max(
        eos_token_id, *Tokenizer.from_buffer(vocabulary.value).get_vocab().values()
    )
    id_dtype = np.min_scalar_type(max_token_id)
    with scratch_tables(spark) as store:
        tokenized_df = store(
            _tokenize(docs, vocabulary, eos_token_id, id_dtype), compression="zstd"
        )
        ids_by_rank = _rank_ids(tokenized_df, id_dtype, max_token_id)
        sorted_df = _encode_ranks(tokenized_df, id_dtype, ids_by_rank).orderBy(
            "doc_id", "text_hash", "row"
        )
        file_stats_df = store(
            _write(
                sorted_df, files.qualify_path(spark, folder), ids_by_rank, file_bytes
            )
        )
        manifest_df = with_running_total(file_stats_df.orderBy("file"), "tokens")
        start_offset = (F.col("running_tokens") - F.col("tokens")).alias("start")
        manifest_df.select("file", "documents", "tokens", start_offset).write.parquet(
            f"{folder}/{MANIFEST}"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` contains its token IDs as
    little-endian unsigned 32-bit integers.
    """
    qualified_path = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        file_system, path = _resolve_filesystem(qualified_path)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile.parse(stream.read())
            offsets = entry["start"] + lengths_to_offsets(token_file.lengths)
            for span in batch_slices(token_file.lengths, BATCH_BYTES // 4):
                ids = pa.array(
                    [
                        ids.tobytes()
                        for ids in token_file.documents(span.start, span.stop)
                    ]
                )
                doc_ids = pa.array(token_file.doc_ids[span], pa.int64())
                columns = [doc_ids, offsets[span], token_file.lengths[span], ids]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    partitioned_df = manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "start"
    )
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize(
    docs: DataFrame, vocabulary: Broadcast, eos_token_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize each text into a binary ``ids`` column.

    ``row`` is a unique tiebreaker that lets a sort spread duplicate rows across partitions.
    """

    def tokenize_batch(texts: list[str]) -> dict[str, list]:
        tokens = text_model(vocabulary.value)(texts)
        eos_bytes = id_dtype.type(eos_token_id).tobytes()
        documents = np.split(tokens.ids.astype(id_dtype), tokens.bounds[1:-1])
        return {"ids": [ids.tobytes() + eos_bytes for ids in documents]}

    tokenize_udf = make_text_udf(
        docs.sparkSession, tokenize_batch, "ids binary", ENCODING_BATCH_BYTES
    )
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        tokenize_udf("text")["ids"].alias("ids"),
    )


def _flatten(values: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def _rank_ids(
    tokenized_df: DataFrame, id_dtype: np.dtype, max_token_id: int
) -> np.ndarray:
    """Return the distinct token IDs in the corpus, sorted by descending frequency."""

    def count_tokens(ids: pa.Array) -> np.ndarray:
        return np.bincount(_flatten(ids, id_dtype), minlength=max_token_id + 1)

    counts = sum_arrays(
        tokenized_df.select("ids"),
        count_tokens,
        max_token_id + 1,
        np.int64,
        BATCH_BYTES,
    )
    return np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
        np.uint32
    )


def _encode_ranks(
    tokenized_df: DataFrame, id_dtype: np.dtype, ids_by_rank: np.ndarray
) -> DataFrame:
    """Replace ``ids`` with encoded ``control`` and ``data`` bytes before the sort shuffles them."""

    def encode_partition(batches: Batches) -> Batches:
        # Tokenization is complete, so evict the tokenizer or the worker would cache it indefinitely.
        text_model.cache_clear()
        ranks = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        for rows in (
            batch[span]
            for batch in batches
            for span in batch_slices_by_bytes(batch["ids"])
        ):
            lengths = (
                pc.binary_length(rows["ids"]).to_numpy().astype(np.int64)
                // id_dtype.itemsize
            )
            control, data = token_format.encode(
                ranks.take(_flatten(rows["ids"], id_dtype)), lengths
            )
            sort_keys = {name: rows[name] for name in ("doc_id", "text_hash", "row")}
            yield pa.record_batch(
                {**sort_keys, "n_tokens": lengths, "control": control, "data": data}
            )

    return map_batches(tokenized_df, encode_partition, _ENCODED_SCHEMA)


def _write(
    sorted_df: DataFrame, folder: str, ids_by_rank: np.ndarray, file_bytes: int
) -> DataFrame:
    """Write token files and return one manifest entry per file. File names sort in document order."""

    def write_partition(batches: Batches) -> Batches:
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        for file_index, rows in enumerate(_rebatch_by_file_size(batches, file_bytes)):
            file_name = f"part-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.svb"
            lengths = rows["n_tokens"].to_numpy()
            control, data = (
                _flatten(rows[stream], np.uint8) for stream in ("control", "data")
            )
            token_file = TokenFile(
                rows["doc_id"].to_pylist(), lengths, ids_by_rank, control, data
            )
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                for section in token_file.sections():
                    stream.write(section)
            entry = {
                "file": file_name,
                "documents": len(lengths),
                "tokens": lengths.sum(),
            }
            yield pa.RecordBatch.from_pylist([entry])

    return map_batches(
        sorted_df, write_partition, "file string, documents long, tokens long"
    )


def _rebatch_by_file_size(batches: Batches, file_bytes: int) -> Iterator[pa.Table]:
    """Rebatch encoded documents into tables of about ``file_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for span in batch_slices_by_bytes(batch["data"], file_bytes // 16):
            buffer.append(batch[span])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= file_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)
    )
