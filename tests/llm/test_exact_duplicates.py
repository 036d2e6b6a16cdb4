import hashlib
from collections import defaultdict

from pyspark.sql.functions import lower

from lastleg.llm import exact_duplicates as module
from lastleg.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    first_occurrence_indices,
)
from tests.llm.corpus import (
    to_multiset,
    edge_case_texts,
    random_text,
    make_texts_df,
    with_conflicting_columns,
)


def brute_force_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).digest()


def test_hash_table_resolves_collisions_by_comparing_content(monkeypatch):
    monkeypatch.setattr(module, "xxh3_64_intdigest", lambda content: 2**64 - 1)
    assert first_occurrence_indices([b"a", b"b", b"", b"a", b"ab", b"", b"b"]) == [
        0,
        1,
        2,
        0,
        4,
        2,
        1,
    ]


def test_oversized_buckets_are_recursively_repartitioned(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    levels, original_settle = [], module._settle
    monkeypatch.setattr(
        module,
        "_settle",
        lambda rows, size, level: levels.append(level)
        or original_settle(rows, size, level),
    )
    rows = [
        (i, random_text(0 if i % 3 == 0 else i % 70, 40)) for i in range(240)
    ] + edge_case_texts()

    assert to_multiset(
        find_exact_duplicates(make_texts_df(spark, rows), table_bytes=8000).collect()
    ) == to_multiset(brute_force_duplicates(rows))
    assert max(levels) >= 1


def test_keeps_one_full_row_per_normalised_text(spark):
    documents = with_conflicting_columns(
        make_texts_df(
            spark,
            [(1, "A"), (3, "a"), (3, "a"), (3, "b"), (None, "c"), (4, None), (2, "")],
        )
    )
    deduplicated = drop_exact_duplicates(documents, lower("text"))
    assert deduplicated.columns == documents.columns
    assert to_multiset(row[:3] for row in deduplicated.collect()) == to_multiset(
        [(3, "a", "own"), (3, "b", "own"), (None, "c", "own"), (4, None, "own")]
    )
