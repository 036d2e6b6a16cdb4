"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is written to Parquet
and read back, so no stage is recomputed and losing an executor only requires retrying its running task.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from lastleg.llm.inputs import read_corpus_table
from lastleg.llm.jaccard_join import drop_near_duplicates
from lastleg.llm.mixing import document_sizes, mix_sources
from lastleg.llm.packing import pack_pieces
from lastleg.llm.recipe import (
    SEQUENCE_TOKENS,
    build_mix_plan,
    train_toxicity_model,
    build_training_pieces,
)
from lastleg.llm.shared_lines import deduplicate_lines
from lastleg.llm.toxicity import drop_toxic
from lastleg.operators.staging import checkpoint
from lastleg.session import build_session
from lastleg.sources.workspace import new_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``data_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left empty."""
    return deduplicate_lines(docs, length_column="n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their original ID."""
    return mix_sources(docs, build_mix_plan(checkpoint(document_sizes(docs))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the token chunks of all documents, each with its IDs and its position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each to a new subdirectory of ``out_dir`` (default: the shared scratch location)."""
    out_dir = out_dir or new_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        stage_dir = f"{out_dir.rstrip('/')}/{name}"
        result.write.parquet(stage_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
