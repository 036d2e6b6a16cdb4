"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lastleg.llm.inputs import read_corpus_table
from lastleg.llm.lattice import PieceVocabulary
from lastleg.llm.mixing import (
    choose_seeds,
    assign_cyclic_weights,
    plan_mix,
    source_sizes,
)
from lastleg.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from lastleg.llm.toxicity import SeverityModel, train_severity_model
from lastleg.operators.staging import checkpoint

LANGUAGE_VOCABULARY_FILE = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096


def load_language_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the SentencePiece vocabulary used by the language models."""
    return PieceVocabulary.from_sentencepiece(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY_FILE, tokenizer_dir)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the labels in ``data_dir``, using their ``toxic`` column as the grade."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return train_severity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def build_mix_plan(document_sizes: DataFrame) -> DataFrame:
    """Compute each source's target, sampling rate and seed. The input is read twice, so checkpoint it first."""
    weighted_sources = assign_cyclic_weights(
        source_sizes(document_sizes, col("size")), SOURCE_WEIGHTS
    )
    return checkpoint(
        choose_seeds(
            plan_mix(weighted_sources, MIX_BUDGET, MAX_REPEATS), document_sizes
        )
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` into pieces and add an ``ids_crc32`` checksum to each piece."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )
