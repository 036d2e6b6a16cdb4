"""Language identification using unigram models marginalised over segmentations.

Each language is modelled as a distribution over the subword pieces of a fixed, public vocabulary. A word's probability
is summed over all its segmentations, so no language is penalised by a particular tokenization. Pieces do not cross word
boundaries, so a text's probability is the product of its word probabilities, and each distinct word is scored once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lastleg.llm.arrays import (
    from_binary_array,
    parent_indices,
    iter_slice_bounds,
    iter_text_slices,
)
from lastleg.llm.lattice import Lattice, PieceVocabulary
from lastleg.llm.tasks import (
    add_library_to_worker_path,
    apply_text_udf,
    sanitize_text,
    checkpoint_rows,
)
from lastleg.llm.words import WordCache, split_terms, split_words

UNDETERMINED = "und"
# The broadcast model uses four bytes per piece and language, which is 128 MB at this limit with 32,000 pieces.
MAX_LANGUAGES = 1000

_LATTICE_CELLS = 400_000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A unigram language classifier. ``log_probabilities`` has one row per piece and one column per language."""

    vocabulary: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            log_joint = self.log_likelihoods(texts)[has_letters] + self.log_priors
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = split_words(texts)
        terms = split_terms(words.distinct)
        term_scores = from_binary_array(self._memo(terms.distinct), np.float32)[
            0
        ].reshape(-1, len(self.languages))
        return np.column_stack(
            [words.sums(terms.sums(column)) for column in term_scores.T]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._score_terms)

    def _score_terms(self, terms: list[str]) -> list[bytes]:
        lattices = (
            Lattice(self.vocabulary, terms[chunk])
            for chunk in _iter_lattice_slices(terms, len(self.languages))
        )
        scores = (
            lattice.log_likelihoods(self.log_probabilities).astype(np.float32)
            for lattice in lattices
        )
        return [row.tobytes() for rows in scores for row in rows]


def train_language_model(
    documents: DataFrame,
    vocabulary: PieceVocabulary,
    iterations: int = 3,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model by expectation maximisation on the ``text`` of every row with a non-null ``lang``.

    The corpus is aggregated once into term counts per language. Each iteration then runs forward-backward over those
    counts on the executors and collects one expected count per language and piece. Duplicate rows each contribute to
    the counts. Languages whose texts contain no letters are skipped; if none remain, the model labels every text as
    undetermined.
    """
    spark = documents.sparkSession
    add_library_to_worker_path(spark)
    labelled = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_terms, "lang string, term string, uses double"
    )
    term_counts = checkpoint_rows(
        partial_counts.groupBy("lang", "term").agg(expr("sum(uses) AS uses"))
    )

    trainable_languages = (
        labelled.groupBy("lang")
        .count()
        .join(term_counts.select("lang").distinct(), "lang")
    )
    doc_counts = dict(
        trainable_languages.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    log_priors = np.log(np.array(list(doc_counts.values()), float))

    def build_model(counts: np.ndarray) -> LanguageModel:
        smoothed = counts + smoothing
        return LanguageModel(
            vocabulary,
            languages,
            log_priors,
            np.log(smoothed / smoothed.sum(0)).astype(np.float32),
        )

    model = build_model(np.zeros((len(vocabulary.pieces), len(languages))))
    for _ in range(iterations if languages else 0):
        model = build_model(_expected_piece_counts(term_counts, model))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed from the full ``text`` column without a shuffle.

    A text that is null or has no letters is labelled ``und`` with score 0. Ties between languages are broken by code
    point order. Existing ``lang_pred`` and ``score`` columns are overwritten; all other columns are preserved.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.identify(texts),
        "lang_pred string, score double",
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in iter_text_slices(batch["text"]):
            words = split_words(batch["text"][chunk])
            terms = split_terms(words.distinct)
            frequencies = np.bincount(
                terms.codes, np.bincount(words.codes)[parent_indices(terms.counts)]
            ).astype(float)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(frequencies)),
                    "term": terms.distinct,
                    "uses": frequencies,
                }
            )


def _expected_piece_counts(term_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = term_counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_model = broadcast_model.value
        counts = np.zeros(current_model.log_probabilities.shape)
        for language, batch in _split_by_language(batches):
            lang_index = current_model.languages.index(language)
            terms = batch["term"].to_pylist()
            frequencies = batch["uses"].to_numpy()
            for chunk in _iter_lattice_slices(terms, 1):
                lattice = Lattice(current_model.vocabulary, terms[chunk])
                counts[:, lang_index] += lattice.expected_counts(
                    current_model.log_probabilities[:, lang_index], frequencies[chunk]
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
        )

    totals = (
        term_counts.mapInArrow(run_e_step, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _iter_lattice_slices(terms: list[str], num_languages: int) -> Iterator[slice]:
    """Yield slices of ``terms`` sized to bound the memory used by each lattice."""
    cell_counts = [(len(term) + 2) * (num_languages + 3) for term in terms]
    return (
        slice(start, end)
        for start, end in iter_slice_bounds(cell_counts, _LATTICE_CELLS)
    )
