"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odowatch.llm.decontamination import mark_contaminated
from odowatch.llm.extraction import extract_main_text
from odowatch.llm.fertility import apply_fertility_rules
from odowatch.llm.language import fit_languages, identify_language
from odowatch.llm.mixing import plan_mix, cyclic_weights, word_count
from odowatch.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from odowatch.llm.quality import fit_quality, score_quality
from odowatch.llm.sharding import assign_shards
from odowatch.llm.token_files import read_token_files, write_token_files
from odowatch.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from odowatch.workspace import materialize, new_folder_path

MIN_QUALITY = 0.3
QUALITY_METADATA = ("n_chars",)
MIX = {"weigh": cyclic_weights((5, 2, 1)), "total_share": 1.5, "max_rate": 2}
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 24
# Storage overhead per document, in addition to its text.
RECORD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(docs, fit_quality(docs, train_labels, QUALITY_METADATA))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    identified = identify_language(docs, fit_languages(docs.filter(~held_out)))
    predicted = F.col("nearest_language").alias("lang_pred")
    return identified.select(
        "doc_id", held_out.alias("held_out"), predicted, "score", "rejected"
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and token metrics and whether it passes the quality rules."""
    evaluated = apply_fertility_rules(
        read_table(spark, data_dir, "documents"), language="lang"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = [
        "chars_per_token",
        "chars_per_byte_token",
        "fallback_share",
        "token_entropy",
    ]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "script", *metric_cols
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_mix(doc_sizes, F.col("size"), **MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "item_id", "overlap"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the reason."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_weight"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to token files and return each document's position and token checksum."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), new_folder_path(spark, "tokens")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        materialize(docs), SHARDS, F.col("size"), F.col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def export_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Write token files to ``folder``, then read them back to build a per-document index."""
    write_token_files(docs, folder, TOKENIZER_FILE, END_ID)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
