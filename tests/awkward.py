"""A small dataset of edge cases permitted by the schemas. All rows and corrupted text are synthetic test data.

Low cardinality produces many ties. The data is also skewed: one partner, one ID and one file each account for
about a third of their table.
"""

import random
from datetime import date, datetime, timedelta

from lastleg.schema import CANCELLATION_REASONS, ORDER_COLUMNS
from tests.builders import CSV_HEADER, to_raw_record, change, csv_line, order

_EDGE_CASE_DATES = [
    *(
        date(2026, 2, 20) + timedelta(days=offset)
        for offset in (0, 6, 7, 8, 9, 16, 16, 28, 29, 35)
    ),
    *map(
        date.fromisoformat,
        (
            "1969-12-31",
            "2024-02-29",
            "2025-12-31",
            "2026-01-01",
            "2026-05-31",
            "2026-06-01",
        ),
    ),
]
_STORED_VALUES = {
    "delivery_person_id": ["FLTRES00DEL00"] * 4
    + ["PUNRES01DEL01", "ÉMBRES123DEL45", "punRES01DEL01", "", "￮", "🛵"],
    "delivery_person_age": [None, 0, 29, 255],
    "delivery_person_rating": [None, "-9.9", "4.4", "4.5", "9.9"],
    "city": ["Pune"] * 9
    + ["pune", "Pune ", "Émbra", "Émbra", "éMBRA", 'D\'Or, "Old"', "a\\b", "X", ""],
    "order_date": _EDGE_CASE_DATES,
    "order_time": [
        *(
            "00:00:00",
            "02:00:00",
            "02:30:00",
            "04:30:01",
            "9:05:00",
            "09:05:00",
            "09:35:00",
            "23:30:00",
            "23:59:59",
        ),
        *("24:00:00", "12:60:00", " 9:05:00", "12:00", "12:00:00\n", ""),
    ],
    "weather_conditions": ["Sunny"] * 4
    + ["Fog", "Stormy", "Sandstorms", "Windy", "Cloudy", "STORMY", "", None],
    "road_traffic_density": ["Low"] * 3 + ["Jam"] * 3 + ["High", "jam", "", None],
    "vehicle_condition": [None, 1],
    "type_of_order": ["Meal", "Snack", "", None],
    "type_of_vehicle": ["scooter", "bicycle", "a=b", None],
    "multiple_deliveries": [0, 0, 0, 2, 2, 10, -1, None],
    "festival": ["No"] * 4 + ["Yes", "yes", None],
    "distance_km": ["0.00", "-0.50", "-20.00", "2.50", "2.99", "3.03", "999.99", None],
    "order_value_inr": [
        "0.00",
        "0.10",
        "0.20",
        "-100.00",
        "100.00",
        "100.00",
        "999999.99",
    ],
    "payment_type": ["UPI", "Cash", " ", None],
    "cancellation_reason": [
        *CANCELLATION_REASONS,
        None,
        "",
        " padded ",
        'a "b", c',
        "ends in \\",
        "पता",
        "two\nlines",
    ],
    "delivery_time_min": ["30.0"] * 20
    + ["29.9", "31.0", "35.5", "60.0", "0.1", "0.0", "-5.0", "9999.9", None, None],
}
_NUMERIC_STRINGS = [
    *(
        "29.0",
        "+7",
        "-0.4",
        "-0.5",
        "255.4",
        "255.5",
        "9.94",
        "9.95",
        "999.995",
        "0.005",
        "-4.45",
        "000000000012",
    ),
    *(
        "1e2",
        ".5",
        "5.",
        "1,5",
        "NaN",
        "NULL",
        "\\N",
        "٣",
        "1 2",
        "\t1",
        "9" * 50,
        "0." + "4" * 50,
    ),
]
_CORRUPT_TEXT = {
    **dict.fromkeys(
        (
            "delivery_person_age",
            "delivery_person_rating",
            "distance_km",
            "order_value_inr",
        ),
        _NUMERIC_STRINGS,
    ),
    **dict.fromkeys(
        ("vehicle_condition", "multiple_deliveries", "delivery_time_min"),
        _NUMERIC_STRINGS,
    ),
    "order_id": [" ORD0 ", "ord0", "1234567890123456", "🛵" * 15],
    "city": ["x" * 30, "x" * 31, " ", "  Pune"],
    "order_date": [
        "2026-02-30",
        "2026-3-1",
        "0999-12-31",
        "1000-01-01",
        "1582-10-10",
        "9999-12-31",
        "2026-03-01 10:00",
    ],
    "order_time": ["0:00:00", "24:00:00", "7:5:00", "07:05:00.1", " 7:05:09 "],
    "type_of_order": ["SNACK", "SnacK", "drinks ", "Brunch"],
    "festival": ["YES", " no", "Maybe"],
    "order_status": ["delivered", "CANCELLED ", "Lost"],
    "cancellation_reason": [
        "traffic DELAY",
        'a "b", c' * 2000,
        "y" * 40,
        '"',
        '""',
        "back\\",
    ],
}


def make_edge_case_tables():
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    orders = [_make_stored_order(rng, f"A{i}") for i in range(1500)]
    orders += [
        order(
            order_id=f"Z{i}",
            order_date="2025-08-04",
            city="Void",
            order_status="Cancelled",
        )
        for i in range(3)
    ]
    return {
        "delivery_orders": orders,
        "city_dim": [
            {"city": city, "region": "West" if city.isascii() else "", "tier": 1}
            for city in ("Pune", "PUNE ", "Émbra", "X", "Void", "Unused")
        ],
        "festival_calendar": [
            {"festival_date": day}
            for day in (
                _EDGE_CASE_DATES[0],
                _EDGE_CASE_DATES[0],
                _EDGE_CASE_DATES[-1],
                date(2030, 1, 1),
            )
        ],
        "order_feed": _make_feed(rng, orders),
        "order_changes": _make_changes(rng, orders),
        "order_extract": [
            {"row_id": 3 * i - 9, **_make_raw_record(rng)}
            for i in rng.sample(range(900), 900)
        ],
        "order_csv_lines": _make_csv_lines(rng),
    }


def _make_stored_order(rng, order_id):
    fields = {name: rng.choice(choices) for name, choices in _STORED_VALUES.items()}
    is_high_risk = (
        fields["road_traffic_density"] == "Jam"
        or fields["order_date"] == _EDGE_CASE_DATES[5]
    )
    status = rng.choices(
        ["Delivered", "Cancelled", "delivered"],
        [50, 49, 1] if is_high_risk else [93, 6, 1],
    )[0]
    return order(order_id=order_id, order_status=status, **fields)


def _make_feed(rng, orders):
    modified_orders = [
        {**row, "cancellation_reason": "", "order_value_inr": "0.10"}
        for row in orders[40:80]
    ]
    feed_rows = []
    for row in (
        *orders[:40],
        *modified_orders,
        *(_make_stored_order(rng, f"F{i}") for i in range(900)),
    ):
        delay = timedelta(hours=rng.choice([-1, 23, 24, 900]))
        feed_rows.append(
            {
                **row,
                "recorded_at": datetime.fromisoformat(str(row["order_date"])) + delay,
            }
        )
    feed_rows += rng.sample(feed_rows, 60) + [feed_rows[-1]] * 500
    return rng.sample(feed_rows, len(feed_rows))


def _make_changes(rng, orders):
    order_ids = (
        [row["order_id"] for row in orders[:100] + orders[-3:]]
        + ["NEW1", "NEW2", "a1", "A1 "]
        + ["A0"] * 50
    )
    change_log = [
        change(
            i - 5, _make_stored_order(rng, rng.choice(order_ids)), rng.random() < 0.3
        )
        for i in range(300)
    ]
    change_log += [
        change(1000 + i, row, is_deleted=True) for i, row in enumerate(orders[-3:])
    ]
    change_log += rng.sample(change_log, 30)
    return rng.sample(change_log, len(change_log))


def _make_raw_record(rng):
    record = to_raw_record(
        _make_stored_order(
            rng,
            rng.choice(["ORD0", f"R{rng.randrange(900)}", f"R{rng.randrange(900)}"]),
        )
    )
    record.update(
        order_time=rng.choice(["9:05:00", "23:59:59"]),
        multiple_deliveries=rng.choice(["0", "2", None]),
    )
    for name in rng.sample(sorted(_CORRUPT_TEXT), rng.choice([0, 1, 1, 2])):
        record[name] = rng.choice([*_CORRUPT_TEXT[name], "", "  ", None])
    return record


def _make_csv_lines(rng):
    def make_file_lines(num_rows, columns=ORDER_COLUMNS, quote_all=False):
        rows = [
            dict(zip(columns, columns)),
            *(_make_raw_record(rng) for _ in range(num_rows)),
        ]
        return [csv_line(row, columns, quote_all).replace("\n", " ") for row in rows]

    valid_line = csv_line(order(order_id="S1"))
    malformed_lines = [
        "",
        valid_line[:40],
        valid_line + ",",
        valid_line.replace("Pune", 'Pu"ne'),
        valid_line.replace("Pune", '"Pune" '),
        '"',
        CSV_HEADER,
    ]
    duplicated_file = make_file_lines(40)
    files = [
        make_file_lines(200) + malformed_lines + [valid_line, "," * 19],
        duplicated_file,
        make_file_lines(60, sorted(ORDER_COLUMNS)),
        make_file_lines(60, ("note", *ORDER_COLUMNS), quote_all=True),
        make_file_lines(
            60,
            [name for name in ORDER_COLUMNS if name not in ("festival", "distance_km")],
        ),
        [CSV_HEADER + ",city", valid_line.replace("S1", "S2") + ",Delhi"],
        [CSV_HEADER.replace("city", " city"), valid_line],
        [CSV_HEADER.replace("city", 'ci"ty'), valid_line],
        ["", "", "word", valid_line],
        [CSV_HEADER],
        duplicated_file,
    ]
    rows = [
        {
            "file_id": 7 * file_index - 7,
            "line_no": 2 * line_index + file_index % 3 + 1,
            "line_text": line,
        }
        for file_index, lines in enumerate(files)
        for line_index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
