from itertools import combinations

from hypothesis import example, given, settings
from hypothesis import strategies as st

from lastleg.llm.patience import find_common_blocks
from lastleg.llm.shared_lines import (
    OverlapRules,
    find_duplicate_positions,
    drop_shared_blocks,
    deduplicate_lines,
)
from tests.llm.corpus import (
    to_multiset,
    edge_case_texts,
    random_text,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)

A, B, C, D, E = (random_text(seed, 12) for seed in "abcde")


def run_line_deduplication(spark, *documents, **rules):
    df = make_texts_df(spark, enumerate(map("\n".join, documents)))
    result = drop_shared_blocks(df, OverlapRules(**rules))
    return [row.text.split("\n") for row in result.orderBy("doc_id").collect()]


def test_patience_diff_anchors_on_unique_lines_and_extends_over_repeated_lines():
    assert find_common_blocks("x}}a}}y", "p}}a}}q") == [(1, 1, 5)]
    assert find_common_blocks("abcde", "dabce") == [(0, 1, 3), (4, 4, 1)]
    assert find_common_blocks("xaay", "paaq") == [(1, 1, 2)]


@settings(database=None, deadline=None)
@given(st.text("abcdefgh"), st.text("abcdefgh"))
def test_common_blocks_match_and_are_ordered(left, right):
    left_end = right_end = 0
    for left_start, right_start, length in find_common_blocks(left, right):
        assert left_start >= left_end and right_start >= right_end and length > 0
        left_end = left_start + length
        right_end = right_start + length
        assert left[left_start:left_end] == right[right_start:right_end]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
@example(earlier=[2, 1, 2, 3, 5, 4], later=[5, 4, 2, 3])
def test_removes_only_common_blocks_and_leaves_none_intact(earlier, later):
    # Each integer serves as both the line's hash and its length.
    earlier_runs = {
        tuple(earlier[start:end])
        for start, end in combinations(range(len(earlier) + 1), 2)
    }
    common_blocks = [
        set(range(start, end))
        for start, end in combinations(range(len(later) + 1), 2)
        if sum(later[start:end]) >= 5 and tuple(later[start:end]) in earlier_runs
    ]
    deleted = set(find_duplicate_positions(earlier, later, later, block_chars=5))
    assert deleted <= set().union(*common_blocks)
    assert all(block & deleted for block in common_blocks)


def test_removes_only_aligned_blocks_from_later_documents(spark):
    documents = (
        [A, "}", B, "first", "Yes.", "end", C],
        ["own", f"  {A}\r", "}", B, "second", "Yes.", "last"],
        [C, "moved", A, "twice", A],
        ["Yes.", "}", D, D],
        [E],
    )
    assert run_line_deduplication(spark, *documents) == [
        documents[0],
        ["own", "second", "Yes.", "last"],
        ["moved", "twice"],
        documents[3],
        documents[4],
    ]


def test_removes_all_reordered_blocks(spark):
    blocks = [[f"first of block {i}", f"second of block {i}"] for i in range(300)]
    assert run_line_deduplication(
        spark, sum(blocks, []), [*sum(reversed(blocks), []), "own"]
    )[1] == ["own"]


def test_removes_frequent_passages_and_optionally_keeps_short_boilerplate(spark):
    passage = [random_text("p", 30), random_text("q", 30)]
    notice = "This page is under a made-up licence."
    documents = [
        [random_text(i, 10), *passage * (i % 2), f"own {i}", notice] for i in range(200)
    ]
    expected = [
        [lines[0], f"own {i}"] if i % 2 and i > 1 else lines
        for i, lines in enumerate(documents)
    ]
    assert run_line_deduplication(spark, *documents, frequent_chars=200) == expected
    assert (
        run_line_deduplication(spark, *documents)[2:]
        == [[lines[0], f"own {i}"] for i, lines in enumerate(documents)][2:]
    )


def test_rare_short_line_anchors_block_of_adjacent_frequent_lines(spark):
    frequent_lines = ["return result", "end function"]
    documents = [[line, f"page {i}"] for i in range(20) for line in frequent_lines]
    documents += [["x = y + 1", *frequent_lines, last_line] for last_line in "ab"]
    assert run_line_deduplication(spark, *documents) == [*documents[:-1], ["b"]]


def test_removes_block_of_short_lines_first_seen_in_separate_documents(spark):
    x, y = "x" * 20, "y" * 20
    for block, num_copies in (([x, y], 2), ([x, *[""] * 40, y], 15)):
        documents = [[x], [y], *([*block, f"own {i}"] for i in range(num_copies))]
        assert run_line_deduplication(spark, *documents) == [
            *documents[:3],
            *([f"own {i}"] for i in range(1, num_copies)),
        ]


def test_overlapping_runs_count_each_character_once(spark):
    menu = [f"menu row {i}" for i in range(10)]
    documents = [*([line] for line in menu), *([*menu, f"own {i}"] for i in range(15))]
    assert run_line_deduplication(spark, *documents, frequent_chars=101) == documents
    assert run_line_deduplication(spark, *documents, frequent_chars=100)[11:] == [
        [f"own {i}"] for i in range(1, 15)
    ]


def test_removes_short_text_when_fully_duplicated(spark):
    text = ["Not found", "Go back"]
    duplicates = [*[text] * 15, [" Not found\r", "Go back"]]
    unaffected = [[*text, "own"], [" ", ""], [" ", ""]]
    assert run_line_deduplication(spark, text, *duplicates, *unaffected) == [
        text,
        *[[""]] * len(duplicates),
        *unaffected,
    ]
    assert run_line_deduplication(spark, [A, *text, B], text) == [[A, *text, B], [""]]


def test_preserves_columns_for_edge_case_rows(spark):
    rows = edge_case_texts()
    documents = with_conflicting_columns(make_texts_df(spark, rows))
    result = drop_shared_blocks(documents)
    expected_changes = {rows[5]: ("and one more line", 500), rows[10]: ("", 1)}
    assert result.columns == [*documents.columns, "lines_deleted"]
    assert to_multiset(
        (row.doc_id, row.text, row.lines_deleted, row.places)
        for row in result.collect()
    ) == to_multiset(
        (row[0], *expected_changes.get(row, (row[1], 0)), "own") for row in rows
    )


def test_drops_emptied_documents_and_updates_length_column(spark):
    rows = [
        (1, A, -1),
        (2, f"{A}\n ", 9),
        (3, f"{A}\nown", 9),
        (4, "", 0),
        (5, None, None),
    ]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, n_chars bigint"
    )
    deduplicated = deduplicate_lines(documents, length_column="n_chars")
    assert deduplicated.dtypes == documents.dtypes
    assert to_multiset(deduplicated.collect()) == to_multiset(
        [rows[0], (3, "own", 3), *rows[3:]]
    )


def test_keeps_first_occurrences_and_removes_long_lines_from_later_documents(
    spark, sample_dir
):
    first_doc_by_line = {}
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        for line in row["text"].split("\n"):
            first_doc_by_line.setdefault(line.strip(" \t\r"), row["doc_id"])
    result = drop_shared_blocks(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).collect()
    remaining = {
        (line.strip(" \t\r"), row.doc_id)
        for row in result
        for line in row.text.split("\n")
    }
    assert remaining >= first_doc_by_line.items()
    assert all(
        first_doc_by_line[line] == doc_id
        for line, doc_id in remaining
        if len(line) >= 30
    )
