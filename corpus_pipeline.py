"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER

Every stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve the input schema. See each stage's operator for how it handles null and empty
text, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odowatch.llm.decontamination import mark_contaminated
from odowatch.llm.mixing import explode_copies, plan_mix, word_count
from odowatch.llm.near_duplicates import drop_near_duplicates
from odowatch.llm.quality import fit_quality, score_quality
from odowatch.llm.queries import (
    MIN_QUALITY,
    MIX,
    QUALITY_METADATA,
    export_tokens,
    read_table,
)
from odowatch.session import build_session
from odowatch.workspace import materialize, new_folder_path, scratch_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"), QUALITY_METADATA)
    scored = score_quality(
        _pack_row_with_inputs(docs, "text", *QUALITY_METADATA), model
    )
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = mark_contaminated(
        _pack_row_with_inputs(docs, "doc_id", "text"), benchmark
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Duplicated rows keep their ``doc_id``."""
    mix_plan = plan_mix(
        _pack_row_with_inputs(docs, "doc_id", "source"), word_count("row.text"), **MIX
    )
    return explode_copies(mix_plan).select("row.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token files, by default in the shared folder, and return their index."""
    return export_tokens(docs, folder or new_folder_path(spark, "tokens"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    *transform_stages, (_, export_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as store:
        for _, stage in transform_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(export_stage(spark, docs, sf_dir, token_folder))


def _pack_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and pack all columns into ``row`` so operators can't overwrite them."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder for the token files")
    args = parser.parse_args()
    index = run(build_session(), args.data, args.output)
    doc_count, token_count = index.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{doc_count} documents and {token_count or 0} tokens in {args.output}")


if __name__ == "__main__":
    main()
