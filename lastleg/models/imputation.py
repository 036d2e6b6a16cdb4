"""Impute nulls with deterministic samples from each column's typical distribution, so every order can be scored."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from lastleg.functions.draws import HashSampler
from lastleg.functions.numbers import clamp

# Typical percentage of orders in each category.
TRAFFIC_WEIGHTS = {"Low": 30, "Medium": 36, "High": 24, "Jam": 10}
WEATHER_WEIGHTS = {
    "Sunny": 38,
    "Cloudy": 24,
    "Windy": 14,
    "Fog": 10,
    "Stormy": 9,
    "Sandstorms": 5,
}


def sample_numeric_defaults(sampler: HashSampler) -> dict[str, Column]:
    """Return a sampling expression for each imputable numeric column, cast to that column's type."""
    age = clamp(sampler.normal("delivery_person_age", mean=29, deviation=6), 18, 55)
    rating = clamp(
        sampler.normal("delivery_person_rating", mean=4.4, deviation=0.35), 2.5, 5.0
    )
    distance = clamp(sampler.exponential("distance_km", mean=4.5) + 0.8, 0.8, 25)
    return {
        "delivery_person_age": age.cast("smallint"),
        "delivery_person_rating": rating.cast("decimal(2,1)"),
        "distance_km": distance.cast("decimal(5,2)"),
    }


def fill_missing_categories(
    orders: DataFrame,
    seed: int = 42,
    traffic_weights: Mapping[str, float] = TRAFFIC_WEIGHTS,
    weather_weights: Mapping[str, float] = WEATHER_WEIGHTS,
) -> DataFrame:
    """Impute null traffic and weather by weighted sampling, flagged in ``traffic_filled`` and ``weather_filled``."""
    sampler = HashSampler("order_id", seed)
    weights = {
        "road_traffic_density": traffic_weights,
        "weather_conditions": weather_weights,
    }
    flagged = orders.selectExpr(
        "*",
        "road_traffic_density is null as traffic_filled",
        "weather_conditions is null as weather_filled",
    )
    return flagged.withColumns(
        {
            name: coalesce(name, sampler.weighted(name, weights[name]))
            for name in weights
        }
    )


def fill_missing_numbers(orders: DataFrame, seed: int = 42) -> DataFrame:
    """Impute null ages, ratings and distances. ``filled_fields`` counts the imputed values for each order."""
    defaults = sample_numeric_defaults(HashSampler("order_id", seed))
    null_count_expr = " + ".join(f"bigint({name} is null)" for name in defaults)
    flagged = orders.selectExpr("*", f"{null_count_expr} as filled_fields")
    return flagged.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )
