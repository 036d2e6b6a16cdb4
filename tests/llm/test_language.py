import math
import zlib

import numpy as np
import pytest

from lastleg.llm.language import identify_languages, train_language_model
from lastleg.llm.lattice import Lattice, PieceVocabulary
from lastleg.llm.queries import language_predictions
from tests.llm.corpus import (
    random_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

VOCABULARY = PieceVocabulary([" a", "ab", " ab", "ba", "bab", "é", "aé", "a b"])


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word_bytes[len(piece) :])
            )


def test_forward_backward_matches_sum_over_all_segmentations():
    words = ["abab", "b", "aéba", "ababab"]
    frequencies = np.array([1.0, 2.0, 3.0, 0.5])
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    )
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word, frequency in zip(words, frequencies):
        paths = list(segmentations(f" {word}".encode()))
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                counts,
                path,
                frequency * probabilities[path, 0].prod() / likelihoods[-1][0],
            )

    lattice = Lattice(VOCABULARY, words)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), frequencies
    ) == pytest.approx(counts)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = language_predictions(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(12)]
    rows = [
        (
            i,
            random_text(i, 20, "xyz" if is_held_out else "abc"),
            "hidden" if is_held_out else "seen",
        )
        for i, is_held_out in enumerate(held_out)
    ]
    assert {
        row.lang_pred
        for row in language_predictions(
            spark, write_corpus(tmp_path, documents=rows)
        ).collect()
    } == {"seen"}


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    examples = [
        ("b", "abab"),
        ("a", "abab"),
        ("z", "жук жж"),
        (None, "qq"),
        ("digits", "123"),
        ("none", None),
    ]
    model = train_language_model(
        spark.createDataFrame(examples, "lang string, text string"), VOCABULARY
    )
    texts = [None, "", "1 + 2", "ABAB", "abab " * 5000 + "жук " * 20_000, "ж" * 3000]
    documents = with_conflicting_columns(
        make_texts_df(spark, enumerate(texts))
    ).selectExpr("*", "'stale' AS score")
    rows = identify_languages(documents, model).orderBy("doc_id").collect()

    assert model.languages == ["a", "b", "z"]
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "a", "z", "z"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and math.isclose(
        rows[3].score, 0.5, abs_tol=0.05
    )
    assert {row.key for row in rows} == {"own"}
