"""Test DataFrame operators against brute-force results, exercising the code paths for large tables."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from lastleg.catalog import discover_queries
from lastleg.operators.histograms import filter_outliers
from lastleg.operators.intervals import count_overlaps
from lastleg.operators.keys import (
    first_per_key,
    last_per_key,
    find_duplicate_keys,
    anti_join_by_position,
)
from lastleg.operators.ranking import rank_descending, running_totals
from lastleg.operators.totals import segment_totals, totals, totals_by_level
from lastleg.sources.inputs import read_orders
from lastleg.specs import load_sql_spec
from tests.builders import make_df, order, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(3)
    return [
        {
            "id": row_id,
            "team": rng.choice(["a", "a", "b", None]),
            "score": rng.choice([7, 7, 7, rng.randrange(-40, 40)]),
        }
        for row_id in range(400)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large, scores):
    scores_df = make_df(spark, scores, "id bigint, team string, score bigint")
    result_df = running_totals(
        scores_df,
        ["-score", "id"],
        {"position": "1", "so_far": "score"},
        within=["team"],
    )

    expected, counts, sums = [], Counter(), Counter()
    for row in sorted(scores, key=lambda row: (-row["score"], row["id"])):
        counts[row["team"]] += 1
        sums[row["team"]] += row["score"]
        expected.append((row["id"], counts[row["team"]], sums[row["team"]]))
    assert_same_rows(values(result_df, "id", "position", "so_far"), expected)
    assert (
        max(Counter(values(result_df.select(spark_partition_id()))).values())
        < len(scores) / 4
    )


@pytest.mark.parametrize("row_count", [400, None])
def test_tied_rows_share_rank_and_running_sum(spark, set_conf, scores, row_count):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = rank_descending(
        make_df(spark, scores, "id bigint, team string, score bigint"),
        "score",
        ["team"],
        row_count,
    )

    def compute_expected(row):
        team_scores = [
            other["score"] for other in scores if other["team"] == row["team"]
        ]
        return (
            row["id"],
            1 + sum(s > row["score"] for s in team_scores),
            sum(s for s in team_scores if s >= row["score"]),
        )

    assert_same_rows(
        values(result_df, "id", "rank", "cumulative"), map(compute_expected, scores)
    )


@pytest.mark.parametrize(
    "package, name",
    [
        ("reports", "cancellation_pareto"),
        ("reports", "cancellation_reasons"),
        ("reports", "lost_revenue_by_reason"),
        ("reports", "overlapping_deliveries"),
        ("reports", "partner_revenue_pareto"),
        ("quality", "category_value_counts"),
        ("quality", "load_audit_by_file"),
        ("reports", "chart_series"),
        ("plans", "export_orders_csv"),
        ("plans", "rca_query_suite"),
        ("plans", "dashboard_dataset"),
        ("plans", "merge_order_changes"),
    ],
)
def test_queries_match_sql_spec_on_large_table_code_paths(
    spark, as_if_large, awkward_dir, package, name
):
    expected_dtypes, expected_rows = run_sql(load_sql_spec(package, name), awkward_dir)
    result_df = discover_queries(package)[name](spark, awkward_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def test_count_overlaps_handles_adjacent_nested_and_identical_intervals(
    spark, as_if_large
):
    intervals = [
        ("a", 0, 10),
        ("a", 10, 20),
        ("a", 12, 13),
        ("b", 0, 20),
        *[("hot", 5, 6)] * 300,
    ]
    rows = [
        {"id": i, "owner": owner, "start_second": start, "end_second": end}
        for i, (owner, start, end) in enumerate(intervals)
    ]
    intervals_df = make_df(
        spark, rows, "id bigint, owner string, start_second bigint, end_second bigint"
    )
    assert values(
        count_overlaps(intervals_df, "owner", "id").orderBy("id"), "overlap_count"
    ) == [0, 1, 1, 0, *[299] * 300]


def test_deduplication_and_duplicate_detection_by_key(spark):
    rows = [
        {"key": key, "at": timestamp, "note": note}
        for key, timestamp, note in (
            ("a", 2, "x"),
            ("a", 1, None),
            ("b", 3, "y"),
            ("c", 4, "z"),
        )
    ]
    records_df = make_df(spark, rows, "key string, at bigint, note string")

    assert_same_rows(
        values(first_per_key(records_df, "key", ["at"])),
        [("a", 1, None), ("b", 3, "y"), ("c", 4, "z")],
    )
    assert_same_rows(
        values(last_per_key(records_df, "key", ["at"])),
        [("a", 2, "x"), ("b", 3, "y"), ("c", 4, "z")],
    )
    assert values(
        find_duplicate_keys(records_df, "key", ["at"]), "key", "first_place.at"
    ) == [("a", 1)]


def test_anti_join_excludes_rows_by_file_and_row_index(spark, as_if_large):
    source_df = spark.range(80_000).selectExpr(
        "id", "if(id < 40000, 'a', 'b') as file", "id % 40000 as row_index"
    )
    positions = [
        *(("a", index) for index in (0, 63, 63, 64, 16_383, 16_384)),
        ("b", 39_999),
        ("c", 1),
        (None, None),
    ]
    excluded_df = spark.createDataFrame(positions, "file string, row_index bigint")

    result_df = anti_join_by_position(source_df, excluded_df)

    assert result_df.columns == ["id"]
    assert sorted(values(result_df, "id")) == sorted(
        set(range(80_000)) - {0, 63, 64, 16_383, 16_384, 79_999}
    )


def test_sigma_clipping_keeps_boundary_values_iterates_and_handles_large_counts(spark):
    histograms = {
        "exactly three deviations": {0: 9, 10: 1},
        "one hides another": {0: 50, 1: 50, 100: 1, 10_000: 1},
        "huge": {99_998: 10**12, 99_999: 10**12, 0: 1},
    }
    rows = [
        {"name": name, "x": x, "frequency": n}
        for name, counts in histograms.items()
        for x, n in counts.items()
    ]
    result_df = filter_outliers(
        make_df(spark, rows, "name string, x bigint, frequency bigint"), ["name"], "x"
    )
    assert_same_rows(
        values(result_df, "name", "passes", "kept"),
        [
            ("exactly three deviations", 0, 10),
            ("one hides another", 2, 100),
            ("huge", 1, 2 * 10**12),
        ],
    )


def test_reaggregated_totals_match_direct_aggregation(spark, awkward_dir):
    orders_df = read_orders(spark, awkward_dir)
    direct_df = totals(orders_df, "month")
    reaggregated_df = totals(totals(orders_df, "city", "order_date"), "month")
    assert reaggregated_df.dtypes == direct_df.dtypes
    assert_same_rows(reaggregated_df.collect(), direct_df.collect())


def test_null_segment_values_are_attributed_to_correct_dimension(spark):
    orders_df = make_df(spark, [order(festival=None), order(multiple_deliveries=None)])
    segments_df = segment_totals(orders_df, ["festival", "multiple_deliveries"])
    assert_same_rows(
        values(segments_df, "dimension", "segment_value"),
        [
            ("festival", None),
            ("festival", "No"),
            ("multiple_deliveries", None),
            ("multiple_deliveries", "0"),
        ],
    )
    with pytest.raises(ValueError, match="differ"):
        totals_by_level(
            orders_df, {"one": ("city", "festival"), "same": ("festival", "city")}
        )
