import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMAS, edge_case_texts, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    documents = [
        (
            doc_id,
            text,
            [None, "xx", "yy"][i % 3],
            ["b", None, "a", ""][i % 4],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(edge_case_texts())
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=documents,
        labels=[
            (901, 1, 1),
            (904, 1, 0),
            (905, None, 0),
            (907, 1, None),
            (908, 0, 0),
            (908, 0, 0),
            (None, 1, 1),
        ],
        embeddings=[
            (0, [1, 2], 1),
            (20, None, 1),
            (40, [0, 0], None),
            (None, [1, 1], 1),
            (1, [2, 1], 1),
            (2, [], 1),
        ],
        pages=[
            (1, None, None),
            (None, "http://example.org/\r\nX: y", ""),
            *[(2, "http://example.org", "<p>é<b")] * 2,
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def null_corpus_dir(tmp_path_factory):
    """Write three null rows per table, plus extra columns whose names conflict with output and internal columns."""
    data_dir = tmp_path_factory.mktemp("null_corpus")
    output_names = "held_out lang_pred score source_size target taken rank spans piece length ids offset grade chars lines"
    for name, schema in SCHEMAS.items():
        columns = {field.name: pa.nulls(3, field.type) for field in schema}
        extra_columns = dict.fromkeys(
            [*CONFLICTING_COLUMNS, *output_names.split()], ["own"] * 3
        )
        pq.write_table(
            pa.table({**columns, **extra_columns}), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
