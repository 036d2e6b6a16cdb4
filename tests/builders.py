"""Builders for small test rows and tables."""

import itertools
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from lastleg.schema import ORDER_COLUMNS, TABLE_SCHEMAS

CSV_HEADER = ",".join(ORDER_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = itertools.count(1)


def order(**overrides):
    """Build a valid delivered order with a unique ID. Dates and decimals may be passed as strings."""
    return {
        "order_id": f"T{next(_id_counter)}",
        "delivery_person_id": "PUNRES01DEL01",
        "delivery_person_age": 30,
        "delivery_person_rating": "4.5",
        "city": "Pune",
        "order_date": "2026-03-02",
        "order_time": "12:00:00",
        "weather_conditions": "Sunny",
        "road_traffic_density": "Low",
        "vehicle_condition": 1,
        "type_of_order": "Meal",
        "type_of_vehicle": "scooter",
        "multiple_deliveries": 0,
        "festival": "No",
        "distance_km": "5.00",
        "order_value_inr": "100.00",
        "payment_type": "UPI",
        "order_status": "Delivered",
        "cancellation_reason": None,
        "delivery_time_min": "30.0",
        **overrides,
    }


def cancelled(**overrides):
    defaults = {
        "order_status": "Cancelled",
        "cancellation_reason": "Customer Cancelled",
        "delivery_time_min": None,
    }
    return order(**{**defaults, **overrides})


def make_order_group(total, num_cancelled=0, **overrides):
    """Build ``total`` orders with the same ``overrides``, of which ``num_cancelled`` are cancelled."""
    return [
        (cancelled if i < num_cancelled else order)(**overrides) for i in range(total)
    ]


def change(change_id, row, is_deleted=False, **overrides):
    return {
        "change_id": change_id,
        "changed_at": datetime(2026, 7, 1),
        "is_deleted": is_deleted,
        **row,
        **overrides,
    }


def to_raw_record(row):
    return {
        name: None if row[name] is None else str(row[name]) for name in ORDER_COLUMNS
    }


def csv_line(row, columns=ORDER_COLUMNS, quote_all=False):
    fields = ("" if row.get(name) is None else str(row[name]) for name in columns)
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or re.search('[,"]', field)
            else field
        )
        for field in fields
    )


def write_csv(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_arrow_table(rows, schema):
    columns = {}
    for name, sql_type in (column.split() for column in schema.split(", ")):
        values = [row.get(name) for row in rows]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                values, pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
            )
        else:
            if sql_type == "date":
                values = [value and date.fromisoformat(str(value)) for value in values]
            columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def make_df(spark, rows, schema="delivery_orders"):
    """Create a DataFrame from ``rows``. ``schema`` is either a table name or a DDL schema string."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def write_parquet(path, rows, table_name):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def write_tables(folder, tables):
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, name)
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_floats(row):
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def values(df, *columns):
    """Collect rows as tuples, or as scalars when one column is given, converting decimals to floats."""
    rows = list(map(with_floats, (df.select(*columns) if columns else df).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows
