"""Reference implementations that compute expected query results in plain Python with exact fractions.

Each implementation is named after its query and takes the tables of a data directory. None shares code or structure
with the Spark jobs or their SQL.
"""

import calendar
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from operator import attrgetter
from types import SimpleNamespace

from lastleg.schema import ORDER_COLUMNS, TABLE_SCHEMAS
from tests.builders import read_rows

CONDITION_COLUMNS = (
    "city",
    "road_traffic_density",
    "weather_conditions",
    "festival",
    "multiple_deliveries",
    "type_of_vehicle",
)
TRAFFIC_MINUTES = {"Low": 0, "Medium": 4, "High": 9, "Jam": 16}
WEATHER_MINUTES = {
    "Sunny": 0,
    "Cloudy": 1,
    "Windy": 2,
    "Fog": 6,
    "Sandstorms": 9,
    "Stormy": 10,
}

REFERENCE_IMPLEMENTATIONS = {}


def worked_out(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def load_tables(data_dir):
    """Load each table as a list of records, enriching orders with their month and region."""

    def to_record(row):
        return SimpleNamespace(
            **{
                name: Fraction(v) if isinstance(v, Decimal) else v
                for name, v in row.items()
            }
        )

    tables = SimpleNamespace(
        **{
            name: list(map(to_record, read_rows(data_dir, name)))
            for name in TABLE_SCHEMAS
        }
    )
    region_by_city = {row.city: row.region for row in tables.city_dim}
    for order in tables.delivery_orders:
        order.month, order.region = str(order.order_date)[:7], region_by_city.get(
            order.city
        )
    tables.orders, tables.festivals = tables.delivery_orders, {
        row.festival_date for row in tables.festival_calendar
    }
    return tables


def group_by(rows, *columns):
    groups = defaultdict(list)
    key = attrgetter(*columns)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def divide_half_up(numerator, denominator, scale):
    if not denominator:
        return None
    quotient = Fraction(numerator) / denominator
    return Fraction(
        math.floor(abs(quotient) * 10**scale + Fraction(1, 2)), 10**scale
    ) * (-1 if quotient < 0 else 1)


def mean(numbers, scale):
    non_null = [number for number in numbers if number is not None]
    return divide_half_up(sum(non_null), len(non_null), scale)


def delivered(orders):
    return [order for order in orders if order.order_status == "Delivered"]


def cancelled(orders):
    return [order for order in orders if order.order_status == "Cancelled"]


def share(orders):
    return Fraction(len(cancelled(orders)), len(orders))


def rate(orders):
    return divide_half_up(100 * len(cancelled(orders)), len(orders), 2)


def value(orders):
    return sum(order.order_value_inr for order in orders)


def revenue(orders):
    return value(delivered(orders))


def times(orders):
    return sorted(
        order.delivery_time_min
        for order in delivered(orders)
        if order.delivery_time_min is not None
    )


def partners(orders):
    return len(group_by(orders, "delivery_person_id"))


def parse_order_hour(order):
    match = re.fullmatch(r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", order.order_time)
    return match and int(match[1])


def percentiles(sorted_values):
    return [
        sorted_values[math.ceil(Fraction(level * len(sorted_values), 100)) - 1]
        for level in (50, 90, 99)
    ]


@worked_out
def cancellation_driver_strength(tables):
    for column in (
        *CONDITION_COLUMNS,
        "vehicle_condition",
        "type_of_order",
        "payment_type",
    ):
        segments = {
            str(key): rows
            for key, rows in group_by(tables.orders, column).items()
            if key is not None
        }
        included_orders = [order for rows in segments.values() for order in rows]
        chi_square = None
        if len(segments) > 1 and 0 < share(included_orders) < 1:
            probabilities = {
                True: share(included_orders),
                False: 1 - share(included_orders),
            }
            cells = [
                (
                    sum(
                        (order.order_status == "Cancelled") == outcome for order in rows
                    ),
                    len(rows) * probability,
                )
                for rows in segments.values()
                for outcome, probability in probabilities.items()
            ]
            chi_square = sum(
                (observed - expected) ** 2 / expected for observed, expected in cells
            )
        eligible_keys = [key for key, rows in segments.items() if len(rows) >= 20]
        worst_key = min(
            eligible_keys, key=lambda key: (-share(segments[key]), key), default=None
        )
        worst_rate = None if worst_key is None else 100 * share(segments[worst_key])
        yield column, len(segments), chi_square, chi_square and math.sqrt(
            chi_square / len(included_orders)
        ), worst_key, worst_rate


@worked_out
def cancellation_segment_search(tables):
    baseline_rate = share(tables.orders)
    for columns in (
        subset for size in (1, 2, 3) for subset in combinations(CONDITION_COLUMNS, size)
    ):
        for rows in group_by(tables.orders, *columns).values():
            segment = {column: getattr(rows[0], column) for column in columns}
            if (
                None not in segment.values()
                and len(rows) >= 20
                and cancelled(rows)
                and share(rows) >= 2 * baseline_rate
            ):
                lift = divide_half_up(share(rows), baseline_rate, 2)
                yield *map(segment.get, CONDITION_COLUMNS), len(rows), len(
                    cancelled(rows)
                ), rate(rows), lift


@worked_out
def cancellation_drill_down(tables):
    for month, segment_orders in group_by(tables.orders, "month").items():
        for step in range(1, len(CONDITION_COLUMNS) + 1):
            baseline_rate = share(segment_orders)
            candidates = [
                (
                    len(rows) * baseline_rate - len(cancelled(rows)),
                    column,
                    str(key),
                    rows,
                )
                for column in CONDITION_COLUMNS
                for key, rows in group_by(segment_orders, column).items()
                if key is not None and len(rows) >= 20 and share(rows) > baseline_rate
            ]
            if candidates:
                negated_excess, column, key, segment_orders = min(candidates)
                yield month, step, column, key, len(segment_orders), len(
                    cancelled(segment_orders)
                ), -negated_excess


@worked_out
def cancellation_spike_days(tables):
    daily_orders = group_by(tables.orders, "city", "order_date")
    for (city, day), rows in daily_orders.items():
        baseline = [
            order
            for offset in range(1, 29)
            for order in daily_orders.get((city, day - timedelta(offset)), [])
        ]
        is_spike = (
            min(len(rows), len(baseline)) >= 20
            and share(rows) > 0
            and share(rows) >= 2 * share(baseline)
        )
        yield city, day, len(rows), rate(rows), len(baseline), rate(baseline), is_spike


@worked_out
def cancellation_rate_change_split(tables):
    for (_, prev_orders), (month, curr_orders) in pairwise(
        sorted(group_by(tables.orders, "month").items())
    ):
        for column in CONDITION_COLUMNS[:4]:
            prev = group_by(prev_orders, column)
            curr = group_by(curr_orders, column)
            for key in {*prev, *curr}:
                prev_rate = 100 * share(prev[key] or curr[key])
                curr_rate = 100 * share(curr[key] or prev[key])
                prev_weight = Fraction(len(prev[key]), len(prev_orders))
                curr_weight = Fraction(len(curr[key]), len(curr_orders))
                yield month, column, key, (
                    curr_weight - prev_weight
                ) * prev_rate, curr_weight * (curr_rate - prev_rate)


@worked_out
def status_profile(tables):
    for status, rows in group_by(tables.orders, "order_status").items():
        yield status, len(rows), divide_half_up(100 * len(rows), len(tables.orders), 2)


@worked_out
def cancellations_by_weather(tables):
    return [
        (weather, len(rows), rate(rows))
        for weather, rows in group_by(tables.orders, "weather_conditions").items()
    ]


@worked_out
def city_rca(tables):
    return [
        (city, rate(rows), mean(times(rows), 1))
        for city, rows in group_by(tables.orders, "city").items()
    ]


@worked_out
def delay_driver_grid(tables):
    cells = group_by(
        delivered(tables.orders), "road_traffic_density", "multiple_deliveries"
    )
    keys = [
        key
        for level in TRAFFIC_MINUTES
        for key in sorted(k for k in cells if k[0] == level and k[1] is not None)
    ]
    precise_means = {
        key: mean(times(cells[key]), 30) if times(cells[key]) else -math.inf
        for key in keys
    }
    for position, key in enumerate(keys, 1):
        rank = 1 + sum(other > precise_means[key] for other in precise_means.values())
        yield position, *key, len(cells[key]), mean(times(cells[key]), 1), rank


@worked_out
def city_monthly_trend(tables):
    groups = group_by(
        [order for order in tables.orders if order.region is not None], "city", "month"
    )
    revenues = {key: revenue(rows) for key, rows in groups.items()}
    prev_by_city = {}
    for (city, month), rows in sorted(groups.items()):
        curr_revenue, (prev_revenue, prev_rank) = revenues[
            city, month
        ], prev_by_city.get(city, (0, None))
        rank = 1 + sum(
            other > curr_revenue
            for (_, other_month), other in revenues.items()
            if other_month == month
        )
        growth = divide_half_up(100 * (curr_revenue - prev_revenue), prev_revenue, 1)
        yield city, month, rows[0].region, len(rows), rate(
            rows
        ), curr_revenue, rank, growth, prev_rank and prev_rank - rank
        prev_by_city[city] = curr_revenue, rank


@worked_out
def city_daily_rolling_kpis(tables):
    daily_orders = group_by(tables.orders, "city", "order_date")
    for (city, day), rows in daily_orders.items():
        window = [
            order
            for offset in range(7)
            for order in daily_orders.get((city, day - timedelta(offset)), [])
        ]
        yield city, day, len(rows), len(window), revenue(window), rate(
            window
        ), partners(window)


@worked_out
def region_city_month_rollup(tables):
    keys = ("region", "city", "month")
    for depth, level in enumerate(("all", *keys)):
        for rows in (
            group_by(tables.orders, *keys[:depth]).values()
            if depth
            else [tables.orders]
        ):
            labels = [
                getattr(rows[0], column) if column in keys[:depth] else None
                for column in keys
            ]
            yield level, *labels, len(rows), partners(rows), rate(rows), revenue(
                rows
            ), mean(times(rows), 1)


@worked_out
def lost_revenue_by_reason(tables):
    for key, orders in group_by(tables.orders, "month", "region").items():
        orders_by_reason = defaultdict(list)
        for order in cancelled(orders):
            orders_by_reason[order.cancellation_reason or None].append(order)
        total_value, losses = value(orders), {
            reason: value(rows) for reason, rows in orders_by_reason.items()
        }
        for reason, lost_revenue in losses.items():
            rank = 1 + sum(other > lost_revenue for other in losses.values())
            yield *key, reason, len(
                orders_by_reason[reason]
            ), lost_revenue, divide_half_up(100 * lost_revenue, total_value, 2), rank


@worked_out
def top_partners_per_city(tables):
    for city, orders in group_by(delivered(tables.orders), "city").items():
        eligible = [
            (-len(rows), partner_id, rows)
            for partner_id, rows in group_by(orders, "delivery_person_id").items()
            if len(rows) >= 15
        ]
        for position, (_, partner_id, rows) in enumerate(sorted(eligible)[:10], 1):
            rating = mean((order.delivery_person_rating for order in rows), 2)
            yield city, position, partner_id, len(rows), rating, mean(
                times(rows), 1
            ), value(rows)


@worked_out
def staffing_by_weekday_hour(tables):
    slots = defaultdict(list)
    for order in tables.orders:
        slots[
            order.city, order.order_date.isoweekday(), parse_order_hour(order)
        ].append(order)
    for key, rows in slots.items():
        num_days = len(group_by(rows, "order_date"))
        partner_days = len(group_by(rows, "order_date", "delivery_person_id"))
        if key[2] is not None:
            yield *key, len(rows), num_days, partner_days, divide_half_up(
                len(rows), num_days, 1
            ), divide_half_up(len(rows), partner_days, 2), rate(rows)


@worked_out
def festival_capacity_gap(tables):
    for city, orders in group_by(tables.orders, "city").items():
        daily_orders = group_by(orders, "order_date")
        for festival_date in tables.festivals & daily_orders.keys():
            baseline_days = [
                daily_orders[day]
                for day in daily_orders.keys() - tables.festivals
                if day.weekday() == festival_date.weekday()
            ]
            baseline = (
                mean(map(len, baseline_days), 1),
                mean(map(partners, baseline_days), 1),
                rate(sum(baseline_days, [])),
            )
            yield city, festival_date, len(daily_orders[festival_date]), partners(
                daily_orders[festival_date]
            ), rate(daily_orders[festival_date]), len(baseline_days), *baseline


@worked_out
def delivery_time_percentiles(tables):
    for key, rows in group_by(tables.orders, "city", "road_traffic_density").items():
        if minutes := times(rows):
            yield *key, len(minutes), *percentiles(minutes), minutes[-1]


@worked_out
def approx_delivery_time_quantiles(tables):
    for month, orders in group_by(tables.orders, "month").items():
        for city, rows in {None: orders, **group_by(orders, "city")}.items():
            if minutes := times(rows):
                yield month, city, len(minutes), *percentiles(minutes)


@worked_out
def duplicate_order_keys(tables):
    rows_by_id = defaultdict(list)
    for row in tables.order_extract:
        rows_by_id[(row.order_id or "").strip(" ")].append(row)
    for order_id, rows in rows_by_id.items():
        if order_id and len(rows) > 1:
            row_ids = [row.row_id for row in rows]
            yield order_id, len(rows), len(group_by(rows, *ORDER_COLUMNS[1:])), min(
                row_ids
            ), max(row_ids)


@worked_out
def extract_column_profile(tables):
    for column in ORDER_COLUMNS:
        counts = Counter(
            (getattr(row, column) or "").strip(" ") for row in tables.order_extract
        )
        blank_count = counts.pop("", 0)
        top_value = min(counts, key=lambda text: (-counts[text], text), default=None)
        yield column, counts.total(), blank_count, len(counts), max(
            map(len, counts), default=None
        ), top_value, counts.get(top_value)


@worked_out
def category_value_counts(tables):
    extra_columns = (
        "type_of_vehicle",
        "type_of_order",
        "payment_type",
        "order_status",
        "cancellation_reason",
    )
    for column in (*CONDITION_COLUMNS[:4], *extra_columns):
        counts = Counter(
            category
            for order in tables.orders
            if (category := getattr(order, column)) is not None
        )
        by_frequency = sorted(
            counts, key=lambda category: (-counts[category], category)
        )
        for position, category in enumerate(sorted(counts), 1):
            percentage = divide_half_up(100 * counts[category], counts.total(), 2)
            yield column, category, counts[
                category
            ], percentage, position, by_frequency.index(category) + 1


@worked_out
def city_coverage(tables):
    lookup_cities = {row.city for row in tables.city_dim}
    orders_by_city = group_by(tables.orders, "city")
    for city in lookup_cities:
        yield city, "matched" if orders_by_city[city] else "no_orders", len(
            orders_by_city[city]
        ), revenue(orders_by_city[city]), None
    for city in orders_by_city.keys() - lookup_cities:
        near_matches = [
            other
            for other in lookup_cities
            if other.strip(" ").encode().lower() == city.strip(" ").encode().lower()
        ]
        yield city, "not_in_lookup", len(orders_by_city[city]), revenue(
            orders_by_city[city]
        ), min(near_matches, default=None)


@worked_out
def order_consistency_checks(tables):
    for order in tables.orders:
        is_delivered = order.order_status == "Delivered"
        is_cancelled = order.order_status == "Cancelled"
        has_delivery_time = order.delivery_time_min is not None
        partner_id_pattern = (
            re.escape(order.city[:3].upper()) + "RES[0-9]{2,}DEL[0-9]{2,}"
        )
        checks = {
            "delivered_without_time": is_delivered and not has_delivery_time,
            "delivered_with_reason": is_delivered and order.cancellation_reason,
            "cancelled_with_time": is_cancelled and has_delivery_time,
            "cancelled_without_reason": is_cancelled and not order.cancellation_reason,
            "invalid_order_time": parse_order_hour(order) is None,
            "partner_code_mismatch": not re.fullmatch(
                partner_id_pattern, order.delivery_person_id
            ),
        }
        yield from ((order.order_id, name) for name, failed in checks.items() if failed)


@worked_out
def flag_festival_days(tables):
    for order in tables.orders:
        calendar_flag = "Yes" if order.order_date in tables.festivals else "No"
        flags_match = (
            None if order.festival is None else order.festival == calendar_flag
        )
        yield order.order_id, order.order_date, order.festival, calendar_flag, flags_match


@worked_out
def reconcile_feed_with_table(tables):
    stored_by_id = group_by(tables.orders, "order_id")
    for order_id, (feed_row, *_) in group_by(tables.order_feed, "order_id").items():
        mismatched_columns = [
            column
            for column in ORDER_COLUMNS
            for stored_row in stored_by_id[order_id]
            if getattr(stored_row, column) != getattr(feed_row, column)
        ]
        outcome = (
            "different"
            if mismatched_columns
            else "same" if stored_by_id[order_id] else "not_stored"
        )
        yield order_id, outcome, ",".join(mismatched_columns) or None, revenue(
            [feed_row]
        ) - revenue(stored_by_id[order_id])


@worked_out
def late_arrival_report(tables):
    periods = defaultdict(list)
    for order, *_ in group_by(tables.order_feed, "order_id").values():
        day = order.order_date
        week_start = day - timedelta(day.weekday())
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        periods["week", week_start, week_start + timedelta(6)].append(order)
        periods["month", day.replace(day=1), day.replace(day=days_in_month)].append(
            order
        )
    for (grain, period_start, period_end), rows in periods.items():
        late_orders = [order for order in rows if order.recorded_at.date() > period_end]
        max_days_late = max(
            ((order.recorded_at.date() - period_end).days for order in late_orders),
            default=0,
        )
        yield grain, period_start, len(rows), len(late_orders), divide_half_up(
            100 * len(late_orders), len(rows), 2
        ), revenue(late_orders), max_days_late


@worked_out
def risk_calibration(tables):
    risk_buckets = defaultdict(list)
    for order in tables.orders:
        risk_pct = 5 + {"High": 5, "Jam": 10}.get(order.road_traffic_density, 0)
        risk_pct += {"Fog": 4, "Stormy": 9, "Sandstorms": 9}.get(
            order.weather_conditions, 0
        )
        risk_pct += 6 * (order.festival == "Yes") + 3 * (
            (order.multiple_deliveries or 0) >= 2
        )
        risk_buckets[order.month, Fraction(risk_pct, 100)].append(order)
    for (month, risk), rows in risk_buckets.items():
        observed = len(cancelled(rows))
        expected = risk * len(rows)
        yield month, risk, len(rows), observed, expected, rate(rows), divide_half_up(
            observed, expected, 2
        )


@worked_out
def delivery_estimate_accuracy(tables):
    errors_by_city = defaultdict(list)
    for order in delivered(tables.orders):
        traffic_delay = TRAFFIC_MINUTES.get(order.road_traffic_density)
        weather_delay = WEATHER_MINUTES.get(order.weather_conditions)
        if None not in (
            traffic_delay,
            weather_delay,
            order.delivery_time_min,
            order.distance_km,
            order.multiple_deliveries,
        ):
            trip_minutes = (
                Fraction("1.6") * order.distance_km
                + Fraction("4.5") * order.multiple_deliveries
            )
            estimate = min(
                max(
                    18
                    + trip_minutes
                    + traffic_delay
                    + weather_delay
                    + 6 * (order.festival == "Yes"),
                    10,
                ),
                90,
            )
            errors_by_city[order.city].append(
                order.delivery_time_min - divide_half_up(estimate, 1, 1)
            )
    for city, errors in errors_by_city.items():
        yield city, len(errors), mean(errors, 2), mean(map(abs, errors), 2), mean(
            (100 * (error > 0) for error in errors), 2
        )
