"""Order schema: columns, data types, constraints and known categorical values."""

from dataclasses import dataclass

# Known values of the categorical columns, in display order.
TRAFFIC_LEVELS = ("Low", "Medium", "High", "Jam")
WEATHER_CONDITIONS = ("Sunny", "Cloudy", "Windy", "Fog", "Stormy", "Sandstorms")
ORDER_TYPES = ("Meal", "Snack", "Drinks", "Buffet")
VEHICLE_TYPES = ("motorcycle", "scooter", "electric_scooter", "bicycle")
FESTIVAL_FLAGS = ("Yes", "No")
PAYMENT_TYPES = ("UPI", "Cash", "Card", "Wallet")
ORDER_STATUSES = ("Delivered", "Cancelled")
CANCELLATION_REASONS = (
    "Customer Cancelled",
    "Restaurant Delay",
    "Delivery Partner Unavailable",
    "Weather Disruption",
    "Traffic Delay",
)


@dataclass(frozen=True)
class OrderField:
    """An order column and its validation rules.

    Integers must be between 0 and ``maximum``. Values that match ``listed`` case-insensitively are normalized to the
    listed case; others are rejected only if ``listed_only`` is set. ``if_absent`` is the default for a missing column.
    """

    name: str
    sql_type: str = "string"
    required: bool = False
    max_length: int | None = None
    maximum: int | None = None
    listed: tuple[str, ...] = ()
    listed_only: bool = False
    is_clock_time: bool = False
    if_absent: str | None = None


ORDER_FIELDS = (
    OrderField("order_id", required=True, max_length=15),
    OrderField("delivery_person_id", required=True, max_length=20),
    OrderField("delivery_person_age", "smallint", maximum=255),
    OrderField("delivery_person_rating", "decimal(2,1)"),
    OrderField("city", required=True, max_length=30),
    OrderField("order_date", "date", required=True),
    OrderField("order_time", required=True, is_clock_time=True),
    OrderField("weather_conditions", max_length=20, listed=WEATHER_CONDITIONS),
    OrderField("road_traffic_density", max_length=10, listed=TRAFFIC_LEVELS),
    OrderField("vehicle_condition", "smallint", maximum=255),
    OrderField("type_of_order", max_length=15, listed=ORDER_TYPES),
    OrderField("type_of_vehicle", max_length=20, listed=VEHICLE_TYPES),
    OrderField("multiple_deliveries", "smallint", maximum=255),
    OrderField("festival", listed=FESTIVAL_FLAGS, listed_only=True, if_absent="No"),
    OrderField("distance_km", "decimal(5,2)"),
    OrderField("order_value_inr", "decimal(8,2)", required=True),
    OrderField("payment_type", max_length=10, listed=PAYMENT_TYPES),
    OrderField("order_status", required=True, listed=ORDER_STATUSES, listed_only=True),
    OrderField("cancellation_reason", max_length=40, listed=CANCELLATION_REASONS),
    OrderField("delivery_time_min", "decimal(5,1)"),
)

ORDER_COLUMNS = tuple(field.name for field in ORDER_FIELDS)
ORDER_SCHEMA = ", ".join(f"{field.name} {field.sql_type}" for field in ORDER_FIELDS)
RAW_ORDER_SCHEMA = ", ".join(f"{name} string" for name in ORDER_COLUMNS)

TABLE_SCHEMAS = {
    "delivery_orders": ORDER_SCHEMA,
    "city_dim": "city string, region string, tier smallint",
    "festival_calendar": "festival_date date, festival_name string",
    "order_feed": f"{ORDER_SCHEMA}, recorded_at timestamp_ntz",
    "order_changes": f"change_id bigint, changed_at timestamp_ntz, is_deleted boolean, {ORDER_SCHEMA}",
    "order_extract": f"row_id bigint, {RAW_ORDER_SCHEMA}",
    "order_csv_lines": "file_id bigint, line_no bigint, line_text string",
}
