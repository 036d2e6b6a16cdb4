"""End-to-end pipeline tests. The corpus, including its injected duplicates and toxic words, is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, to_multiset, random_text, write_corpus
from tests.llm.test_packing import (
    TRAINING_TOKENIZER_FILE,
    validate_and_count_sequences,
    reference_chunks,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = random_text("passage", 60)
    clean = {
        i: f"{random_text(i, 40)}\n{random_text(-i - 1000, 40)}" for i in range(100)
    }
    toxic = {i: f"{random_text(i, 80)} zurt zurt" for i in range(100, 120)}
    duplicates = {
        200: clean[0],
        201: clean[1].replace("\n", " ") + " again",
        202: f"{random_text(202, 40)}\n{passage}",
        203: f"{passage}\n{random_text(203, 40)}",
    }
    documents = [
        (i, text, "xx", f"src{i % 3}", len(text))
        for i, text in {**clean, **toxic, **duplicates}.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[(i, 1, int(i in toxic)) for i in range(20, 112)],
    )

    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    stages = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic, line_deduped, doc_deduped, mixed = (
        [(row.doc_id, row.text) for row in stage.collect()] for stage in stages
    )

    assert all(stage.columns == DOCUMENT_SCHEMA.names for stage in stages)
    assert dict(non_toxic) == {**clean, **duplicates}
    assert dict(line_deduped) == {
        **clean,
        201: duplicates[201],
        202: duplicates[202],
        203: random_text(203, 40),
    }
    assert set(line_deduped) - set(doc_deduped) == {(201, duplicates[201])}
    assert set(mixed) < set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert to_multiset((*row[:4], row.ids) for row in packed) == to_multiset(
        reference_chunks(mixed, TRAINING_TOKENIZER_FILE, 4096)
    )
    assert (
        validate_and_count_sequences(packed, 4096)
        <= sum(row.length for row in packed) / 4096 + 2
    )


@pytest.mark.parametrize(
    "data", ["odd_corpus_dir", "null_corpus_dir", "empty_corpus_dir"]
)
def test_pipeline_handles_edge_case_null_and_empty_tables(request, spark, data):
    packed = corpus_pipeline.run(spark, request.getfixturevalue(data)).collect()
    assert bool(validate_and_count_sequences(packed, 4096)) == (
        data == "odd_corpus_dir"
    )
