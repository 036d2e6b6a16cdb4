"""Tests for column expressions, checked against exact arithmetic and known calendar dates."""

import itertools
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from lastleg.functions import times
from lastleg.functions.draws import HashSampler
from lastleg.functions.numbers import (
    clamp,
    comparable_ratio,
    percent,
    decimal_product,
    ratio,
)
from lastleg.functions.text import format_display_value, quote
from tests.builders import make_df, values


def round_fraction(fraction, places):
    unscaled = math.floor(abs(fraction) * 10**places + Fraction(1, 2))
    return Decimal(-unscaled if fraction < 0 else unscaled).scaleb(-places)


def test_ratios_round_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(1)
    small_pairs = itertools.product(range(-40, 41), (-160, -8, 3, 32, 40, 160, 2000))
    # Quotients within one part in a trillion of a rounding tie, which any intermediate rounding would turn into a tie.
    near_ties = [(5 * 10**12 + offset, 10**15) for offset in (-1, 0, 1)]
    large_pairs = [
        (rng.randrange(-(10**15), 10**15), rng.randrange(10**3, 10**15))
        for _ in range(500)
    ]
    rows = [
        {"a": Decimal(a).scaleb(-2), "b": Decimal(b).scaleb(-2)}
        for a, b in (*small_pairs, *near_ties, *large_pairs)
    ]

    result = make_df(spark, rows, "a decimal(18,2), b decimal(18,2)").select(
        "*", ratio("a", "b", 2), percent("a", "b", 1)
    )

    for a, b, quotient, percentage in result.collect():
        assert quotient == round_fraction(Fraction(a) / Fraction(b), 2)
        assert percentage == round_fraction(100 * Fraction(a) / Fraction(b), 1)


def test_ratios_return_null_for_zero_denominator(spark):
    ratio_cols = (
        ratio("1", "id", 2),
        ratio("1", "id", None),
        comparable_ratio("1", "id"),
    )
    assert values(spark.range(1).select(*ratio_cols)) == [(None, None, None)]


def test_arithmetic_is_exact_for_trillions_of_orders(spark):
    lift = ratio(
        decimal_product("300000000000", "4000000000000"),
        decimal_product("1000000000000", "480000000000"),
        2,
    )
    is_less = comparable_ratio("9999999998", "9999999999") < comparable_ratio(
        "9999999999", "10000000000"
    )
    assert values(
        spark.range(1).select(
            lift, percent("480000000000", "4000000000000", 2), is_less
        )
    ) == [
        (2.5, 12, True),
    ]


def test_clamp_preserves_nulls(spark):
    df = make_df(spark, [{"x": x} for x in (None, 1, 50, 99)], "x bigint")
    assert values(df.select(clamp(col("x"), 10, 90).alias("x")), "x") == [
        None,
        10,
        50,
        90,
    ]


def test_hour_of_day_parses_only_valid_times(spark):
    expected_hours = {
        "0:00:00": 0,
        "09:05:00": 9,
        "23:59:59": 23,
        "24:00:00": None,
        "9:5:00": None,
        "10:00:00\n": None,
    }
    df = make_df(
        spark, [{"order_time": text} for text in expected_hours], "order_time string"
    )
    assert dict(values(df.select("order_time", times.hour_of_day()))) == expected_hours


def test_order_timestamps_round_trip_through_epoch_seconds(spark):
    # The second timestamp falls in a DST gap, so it does not exist in the session time zone.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2026, 3, 8, 2, 30),
        datetime(9999, 12, 31, 9, 5, 7),
    ]
    rows = [
        {"order_date": ts.date(), "order_time": f"{ts.hour}:{ts:%M:%S}"}
        for ts in timestamps
    ]
    epoch_df = make_df(spark, rows, "order_date date, order_time string").select(
        times.to_epoch_seconds().alias("placed")
    )
    assert (
        values(epoch_df.select(times.to_local_timestamp("placed").alias("at")), "at")
        == timestamps
    )


def test_periods_span_whole_weeks_and_months(spark):
    df = make_df(spark, [{"order_date": "2024-02-29"}], "order_date date")
    bounds = [
        bound_fn(grain)
        for grain in times.GRAINS
        for bound_fn in (times.period_start, times.period_end)
    ]
    assert values(df.select(*bounds)) == [
        (date(2024, 2, 26), date(2024, 3, 3), date(2024, 2, 1), date(2024, 2, 29))
    ]
    with pytest.raises(ValueError, match="grain"):
        times.period_start("fortnight")


def test_quoted_sql_literals_round_trip(spark):
    texts = [
        "it's",
        "back\\slash\\",
        'say "hi"',
        "two\nlines",
        "%_",
        "${spark.master}",
        "",
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(quote, texts)).first()) == texts


@pytest.mark.parametrize(
    "value, kind, shown",
    [
        ("1234566.50", "money", "1,234,567"),
        ("-0.40", "money", "0"),
        ("8.5", "percent", "8.50%"),
        ("1031", "minutes", "1031.0"),
        ("200000", "count", "200000"),
    ],
)
def test_display_formats(spark, value, kind, shown):
    assert (
        spark.range(1).selectExpr(format_display_value(value, kind)).first()[0] == shown
    )


def test_hash_sampler_depends_only_on_seed_label_and_key(spark):
    def sample_uniform(df, label="x", seed=42):
        return dict(values(df.select("id", HashSampler("id", seed).uniform(label))))

    baseline = sample_uniform(spark.range(200))
    assert (
        sample_uniform(spark.range(100, 200).repartition(7)).items() <= baseline.items()
    )
    assert not set(baseline.values()) & {
        *sample_uniform(spark.range(200), "y").values(),
        *sample_uniform(spark.range(200), seed=1).values(),
    }


def test_weighted_sampling_skips_zero_weights_and_rejects_negative_weights(spark):
    sampler = HashSampler("id")
    samples_df = spark.range(500).select(
        sampler.weighted("x", {"a": 0, "b": 1, "c": 0, "d": 1, "e": 0}).alias("pick")
    )
    assert set(values(samples_df, "pick")) == {"b", "d"}
    with pytest.raises(ValueError, match="weights"):
        sampler.weighted("x", {"a": -1, "b": 2})
