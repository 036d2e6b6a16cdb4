"""Tests for CSV line parsing and field validation. The malformed input is synthetic."""

from datetime import date
from decimal import Decimal

from lastleg.operators.staging import checkpoint
from lastleg.quality.validation import conform_orders
from lastleg.schema import ORDER_COLUMNS
from lastleg.sources.inputs import read_table
from lastleg.sources.landing import parse_lines, read_exports
from lastleg.sources.numbering import compute_line_offsets, with_line_numbers
from tests.builders import to_raw_record, make_df, order, values, write_csv
from tests.comparison import assert_same_rows

ACCEPTED_CASES = [
    ("delivery_person_age", " 29.0 ", 29),
    ("delivery_person_age", "255.4", 255),
    ("delivery_person_age", "-0.4", 0),
    ("delivery_person_rating", "-4.45", Decimal("-4.5")),
    ("order_value_inr", "+999999.994", Decimal("999999.99")),
    ("order_date", "2024-02-29", date(2024, 2, 29)),
    ("order_time", "9:05:00", "09:05:00"),
    ("order_status", "dELIVERED ", "Delivered"),
    ("type_of_order", "Snac\N{KELVIN SIGN}", "Snac\N{KELVIN SIGN}"),
    ("city", " pune\t", "pune\t"),
    ("city", "🛵" * 30, "🛵" * 30),
    ("festival", "  ", None),
    ("cancellation_reason", "NULL", "NULL"),
]
REJECTED_CASES = [
    ("order_id", " ", "not_null"),
    ("order_id", "1234567890123456", "length"),
    ("delivery_person_age", "255.5", "range"),
    ("delivery_person_age", "1e2", "type"),
    ("delivery_person_rating", "9.95", "range"),
    ("order_value_inr", "9" * 60, "range"),
    ("distance_km", "NaN", "type"),
    ("distance_km", "٣", "type"),
    ("order_date", "2026-02-30", "type"),
    ("order_date", "2026-03-01T00", "type"),
    ("order_time", "24:00:00", "type"),
    ("order_status", "Lost", "enum"),
    ("festival", "Maybe", "enum"),
]


def conform_cases(spark, cases):
    rows = [{**to_raw_record(order()), column: text} for column, text, _ in cases]
    return zip(cases, conform_orders(make_df(spark, rows, "order_extract")).collect())


def test_valid_fields_are_normalized_and_cast_to_schema_types(spark):
    for (column, text, expected), row in conform_cases(spark, ACCEPTED_CASES):
        assert (row[column], row.is_valid, row.problems) == (expected, True, None), text


def test_invalid_field_is_nulled_and_reports_failed_rule(spark):
    for (column, text, rule), row in conform_cases(spark, REJECTED_CASES):
        assert (row[column], row.is_valid, row.problems, row.city) == (
            None,
            False,
            f"{column}: {rule}",
            "Pune",
        ), text


def test_missing_columns_use_default_values(spark):
    raw_df = make_df(spark, [to_raw_record(order())], "order_extract").drop(
        "festival", "distance_km"
    )
    assert values(conform_orders(raw_df), "festival", "distance_km", "is_valid") == [
        ("No", None, True)
    ]


def test_conform_orders_is_idempotent(spark, awkward_dir):
    valid_rows = [
        row
        for row in conform_orders(
            read_table(spark, awkward_dir, "order_extract")
        ).collect()
        if row.is_valid
    ]
    reconformed_df = conform_orders(
        make_df(
            spark,
            [{"row_id": row.row_id, **to_raw_record(row)} for row in valid_rows],
            "order_extract",
        )
    )
    assert len(valid_rows) > 200
    assert reconformed_df.collect() == valid_rows


def test_parse_lines_enforces_strict_quoting_and_maps_columns_by_header(spark):
    expected_by_line = {
        'x,"a, ""b""",1': (True, 'a, "b"', "1", "No"),
        ',"", 2 ': (True, None, " 2 ", "No"),
        'x,"""",back\\': (True, '"', "back\\", "No"),
        "x,short": (False, None, None, None),
        "x,a,1,long": (False, None, None, None),
        'x,a"b,1': (False, None, None, None),
        'x,"a" ,1': (False, None, None, None),
        "": (False, None, None, None),
    }
    rows = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(['note,"city",order_id', *expected_by_line], 5)
    ]
    parsed_df = parse_lines(make_df(spark, rows, "order_csv_lines")).orderBy("line_no")
    assert values(parsed_df, "well_formed", "city", "order_id", "festival") == list(
        expected_by_line.values()
    )
    assert parsed_df.columns[-len(ORDER_COLUMNS) :] == list(ORDER_COLUMNS)


def test_line_numbers_are_consecutive_across_file_splits(spark, set_conf, tmp_path):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a b.csv": [f"line {n}" * (n % 3) for n in range(500)],
        "deeper/c.csv": ["only"],
    }
    for name, lines in files.items():
        write_csv(tmp_path / name, *lines)

    records_df = checkpoint(read_exports(spark, str(tmp_path)))
    numbered_lines = values(
        with_line_numbers(records_df, compute_line_offsets(records_df)).orderBy(
            "file", "line_no"
        ),
        "line_no",
        "line_text",
    )

    assert_same_rows(
        numbered_lines,
        [line for lines in files.values() for line in enumerate(lines, 1)],
        ordered=True,
    )
