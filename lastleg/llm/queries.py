"""Queries that run the operators on the full tables in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
)

from lastleg.llm import mixing
from lastleg.llm.exact_duplicates import find_exact_duplicates
from lastleg.llm.inputs import read_corpus_table
from lastleg.llm.jaccard_join import find_similarity_groups
from lastleg.llm.language import identify_languages, train_language_model
from lastleg.llm.neighbours import build_index, search_index
from lastleg.llm.packing import pack_pieces
from lastleg.llm.personal_data import find_personal_data
from lastleg.llm.recipe import (
    SEQUENCE_TOKENS,
    load_language_vocabulary,
    build_mix_plan,
    train_toxicity_model,
    build_training_pieces,
)
from lastleg.llm.shared_lines import drop_shared_blocks
from lastleg.llm.toxicity import assess_toxicity
from lastleg.operators.joins import join_null_safe
from lastleg.operators.staging import broadcast_if_small, checkpoint

# PII kinds that are detected by format alone, without a context keyword.
CONTEXT_FREE_PII_KINDS = ("email", "ip", "card", "phone")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, selected by id checksum, are held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    model = train_language_model(
        documents.filter("NOT held_out"), load_language_vocabulary()
    )
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words and copies it adds to the mix."""
    doc_sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    doc_sizes = checkpoint(
        doc_sizes.withColumn("row_id", monotonically_increasing_id())
    )
    plan = build_mix_plan(doc_sizes)
    mixed = mixing.mix_sources(doc_sizes, plan)
    sampled_totals = mixed.groupBy("row_id").agg(
        expr("sum(size) AS taken"), expr("count(*) AS n")
    )
    return join_null_safe(
        doc_sizes.join(sampled_totals, "row_id", "left"),
        broadcast_if_small(plan),
        ["source"],
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "coalesce(n, 0) AS copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the context-free PII spans, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CONTEXT_FREE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*CONTEXT_FREE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum instead of its token ids."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and its group at a Jaccard threshold of 0.75."""
    return find_similarity_groups(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, predicted grade, and whether it is rejected as toxic."""
    scored = assess_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.selectExpr("doc_id", "severity", "grade", "rejected AS toxic")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group: the retained document's id, the group size and the text digest."""
    duplicate_groups = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return duplicate_groups.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(content_sha256)) AS text_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and count the lines and characters deleted."""
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "length(text) AS chars"
    )
    return drop_shared_blocks(documents).selectExpr(
        "doc_id",
        "text",
        "lines_deleted",
        "bigint(coalesce(chars - length(text), 0)) AS chars_deleted",
    )
