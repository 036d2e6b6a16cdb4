"""Test scoring rules on known cases, model fits against brute-force solutions, and predictions on holdout data."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, expr

from lastleg.diagnostics.queries import mix_adjusted_cancellation_rate
from lastleg.models import (
    fitting,
    forecast,
    partner_effects,
    prediction,
    queries,
    rule_tree,
    rules,
)
from lastleg.models.queries import HOLDOUT_START
from lastleg.schema import CANCELLATION_REASONS, TRAFFIC_LEVELS, WEATHER_CONDITIONS
from lastleg.sources.inputs import read_orders
from tests.builders import (
    cancelled,
    make_df,
    make_order_group,
    order,
    read_rows,
    values,
    write_tables,
)

parametrize_data_dirs = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


def load_orders(data_dir):
    orders = pd.read_parquet(f"{data_dir}/delivery_orders.parquet")
    orders = orders.astype(
        {"distance_km": float, "delivery_time_min": float, "multiple_deliveries": float}
    )
    return orders.assign(is_cancelled=orders.order_status == "Cancelled")


def filter_timed_deliveries(orders):
    return orders[
        (orders.order_status == "Delivered") & orders.delivery_time_min.notna()
    ]


def test_rules_score_worst_case_baseline_and_unknown_values(spark):
    worst_case_order = order(
        road_traffic_density="Jam",
        weather_conditions="Stormy",
        festival="Yes",
        multiple_deliveries=3,
        distance_km="25.00",
    )
    unknown_values_order = order(
        road_traffic_density="jam",
        weather_conditions=None,
        festival=None,
        multiple_deliveries=None,
    )
    orders_df = make_df(
        spark,
        [
            worst_case_order,
            order(distance_km="0.03", festival=None),
            unknown_values_order,
        ],
    )

    scored_df = rules.estimate_delivery_time(rules.score_cancellation_risk(orders_df))

    assert values(scored_df, "cancellation_risk", "estimated_time_min") == [
        (0.33, 90),
        (0.05, 18),
        (0.05, None),
    ]


def test_rules_accept_custom_coefficients(spark):
    orders_df = make_df(spark, [order(weather_conditions="Hail"), order()])
    risk_rules = replace(
        rules.RISK_RULES, base=0.125, traffic={}, weather={"Hail": 0.9}
    )
    time_rules = replace(rules.DELIVERY_TIME_RULES, weather={"Hail": 0.05}, per_km=1)
    reason_rules = rules.ReasonRules(
        {"a": 1, "b": 1}, (rules.ReasonBoost("b", "weather_conditions", ("Hail",), 2),)
    )

    assert values(
        rules.score_cancellation_risk(orders_df, risk_rules), "cancellation_risk"
    ) == [0.55, 0.125]
    assert values(
        rules.estimate_delivery_time(orders_df, time_rules), "estimated_time_min"
    ) == [23.1, None]
    assert values(
        rules.expected_reason_mix(orders_df, reason_rules), "probability"
    ) == [0.25, 0.75, 0.5, 0.5]


@parametrize_data_dirs
def test_delivery_time_fit_matches_least_squares_solution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    train = filter_timed_deliveries(load_orders(data_dir)).dropna(
        subset=["distance_km", "multiple_deliveries"]
    )
    train = train[
        train.road_traffic_density.isin(TRAFFIC_LEVELS)
        & train.weather_conditions.isin(WEATHER_CONDITIONS)
    ]
    features = {
        **train.assign(base=1, festival_yes=train.festival == "Yes"),
        **{
            f"traffic_{value.lower()}": train.road_traffic_density == value
            for value in TRAFFIC_LEVELS
        },
        **{
            f"weather_{value.lower()}": train.weather_conditions == value
            for value in WEATHER_CONDITIONS
        },
    }

    terms, coefficients, sample_sizes = zip(
        *values(queries.fit_delivery_time_rules(spark, data_dir))
    )

    design_matrix = np.column_stack([features[term] for term in terms]).astype(float)
    expected_coefficients = np.linalg.lstsq(
        design_matrix, train.delivery_time_min, rcond=None
    )[0]
    assert sample_sizes == (len(train),) * 12
    np.testing.assert_allclose(
        design_matrix @ coefficients, design_matrix @ expected_coefficients, atol=1e-8
    )


@parametrize_data_dirs
def test_fitted_odds_ratios_maximise_likelihood(request, spark, data):
    data_dir = request.getfixturevalue(data)
    orders = load_orders(data_dir)
    traffic = orders.road_traffic_density
    weather = orders.weather_conditions
    indicators = [
        traffic == "High",
        traffic == "Jam",
        weather == "Fog",
        weather.isin(["Stormy", "Sandstorms"]),
    ]
    design_matrix = np.column_stack(
        [
            np.ones(len(orders)),
            *indicators,
            orders.festival == "Yes",
            orders.multiple_deliveries >= 2,
        ]
    )

    _, counts, odds_ratios = zip(
        *values(queries.fit_cancellation_odds(spark, data_dir))
    )

    assert list(counts) == design_matrix.sum(axis=0).tolist()
    gradient = design_matrix.T @ (
        orders.is_cancelled - 1 / (1 + np.exp(-design_matrix @ np.log(odds_ratios)))
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-7)


def test_odds_ratios_are_null_for_absent_terms_and_finite_under_perfect_separation(
    spark,
):
    rows = make_order_group(10, 2) + make_order_group(10, 5, road_traffic_density="Jam")
    odds_ratios = values(
        fitting.fit_cancellation_odds(make_df(spark, rows)), "odds_ratio"
    )
    assert odds_ratios == [
        pytest.approx(0.25),
        None,
        pytest.approx(4),
        None,
        None,
        None,
        None,
    ]

    separable_df = make_df(
        spark, make_order_group(5) + make_order_group(5, 5, road_traffic_density="Jam")
    )
    base_odds, _, jam_odds_ratio, *_ = values(
        fitting.fit_cancellation_odds(separable_df), "odds_ratio"
    )
    assert 0 <= base_odds < 1e-6 and 1e6 < jam_odds_ratio < float("inf")


def assert_partner_effects_are_optimal(result_df, data_dir):
    train = filter_timed_deliveries(load_orders(data_dir))
    group_keys = [
        train.road_traffic_density,
        train.weather_conditions,
        train.multiple_deliveries,
        np.floor(train.distance_km),
    ]
    condition_id = train.groupby(group_keys, dropna=False).ngroup()
    partner_dummies = pd.get_dummies(train.delivery_person_id, dtype=float)
    centred = (
        partner_dummies - partner_dummies.groupby(condition_id).transform("mean")
    ).to_numpy()
    effects = np.linalg.solve(
        centred.T @ centred + 15 * np.eye(partner_dummies.shape[1]),
        centred.T @ train.delivery_time_min,
    )

    actual = (
        pd.DataFrame(values(result_df), columns=result_df.columns)
        .set_index("delivery_person_id")
        .loc[partner_dummies.columns]
    )
    times_by_partner = train.groupby("delivery_person_id").delivery_time_min
    assert result_df.count() == partner_dummies.shape[1]
    np.testing.assert_array_equal(actual.timed_orders, times_by_partner.size())
    np.testing.assert_allclose(
        actual.avg_delivery_time_min, times_by_partner.mean(), rtol=1e-12
    )
    np.testing.assert_allclose(
        actual.adjusted_time_min, train.delivery_time_min.mean() + effects, rtol=1e-9
    )


def test_partner_effects_match_closed_form_solution(spark, sample_dir):
    assert_partner_effects_are_optimal(
        queries.partner_adjusted_delivery_time(spark, sample_dir), sample_dir
    )


def test_partner_effects_with_broadcast_disabled(spark, as_if_large, awkward_dir):
    assert_partner_effects_are_optimal(
        queries.partner_adjusted_delivery_time(spark, awkward_dir), awkward_dir
    )
    with pytest.raises(RuntimeError, match="converge"):
        partner_effects.partner_adjusted_times(
            read_orders(spark, awkward_dir), max_iterations=1
        )


@parametrize_data_dirs
def test_mix_adjustment_matches_row_level_raking(request, spark, data):
    data_dir = request.getfixturevalue(data)
    orders = load_orders(data_dir)
    month = orders.order_date.astype(str).str[:7]
    weight = pd.Series(1.0, orders.index)
    segments = [
        orders[name].fillna("<null>")
        for name in ("road_traffic_density", "weather_conditions", "festival")
    ]
    for segment in segments * 20:
        current_share = weight.groupby([month, segment]).transform(
            "sum"
        ) / weight.groupby(month).transform("sum")
        weight *= segment.map(segment.value_counts(normalize=True)) / current_share
    adjusted_rate = (weight * orders.is_cancelled).groupby(
        month
    ).sum() / weight.groupby(month).sum()

    months, *metrics = zip(
        *sorted(values(mix_adjusted_cancellation_rate(spark, data_dir)))
    )

    by_month = orders.is_cancelled.groupby(month)
    assert list(months) == list(adjusted_rate.index)
    np.testing.assert_allclose(
        metrics,
        [by_month.size(), 100 * by_month.mean(), 100 * adjusted_rate],
        rtol=1e-11,
    )


def test_delivery_time_model_beats_mean_baseline_on_holdout(spark, sample_dir):
    orders = load_orders(sample_dir)
    train_mean = filter_timed_deliveries(
        orders[orders.order_date < HOLDOUT_START]
    ).delivery_time_min.mean()

    result = queries.predict_delivery_time(spark, sample_dir).toPandas()

    assert (
        len(result) == (orders.order_date >= HOLDOUT_START).sum()
        and np.isfinite(result.predicted_time_min).all()
    )
    mae = (result.predicted_time_min - result.actual_time_min).abs().mean()
    assert mae <= 0.5 * (train_mean - result.actual_time_min).abs().mean()


def test_cancellation_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir
):
    result = queries.predict_cancellation(spark, sample_dir).toPandas()

    risk = result.cancellation_probability
    labels = result.is_cancelled
    mann_whitney_u = risk.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    assert risk.between(0, 1).all()
    assert mann_whitney_u / (labels.sum() * (~labels).sum()) >= 0.62
    assert abs(risk.mean() - labels.mean()) <= 0.03


def test_reason_model_beats_class_prior_log_loss_on_holdout(spark, sample_dir):
    orders = load_orders(sample_dir)
    train_reasons = orders[
        orders.is_cancelled & (orders.order_date < HOLDOUT_START)
    ].cancellation_reason
    class_priors = train_reasons[train_reasons.isin(CANCELLATION_REASONS)].value_counts(
        normalize=True
    )

    result = queries.predict_cancellation_reason(spark, sample_dir).toPandas()

    recorded = result[result.is_recorded]
    assert (
        len(result)
        == 5 * (orders.is_cancelled & (orders.order_date >= HOLDOUT_START)).sum()
    )
    np.testing.assert_allclose(result.groupby("order_id").probability.sum(), 1)
    assert (
        -np.log(recorded.probability).mean()
        <= 0.96 * -np.log(recorded.reason.map(class_priors)).mean()
    )


def test_unseen_feature_values_and_reasons_get_nonzero_probability(spark):
    model = prediction.train_cancellation_reason(
        make_df(spark, make_order_group(30, 30, cancellation_reason="Traffic Delay"))
    )
    unseen_order = cancelled(
        road_traffic_density="it's odd",
        weather_conditions=None,
        festival=None,
        multiple_deliveries=9,
    )

    probabilities = dict(
        values(
            prediction.predict_cancellation_reason(
                make_df(spark, [unseen_order]), model
            ),
            "reason",
            "probability",
        )
    )

    assert (
        probabilities.keys() == set(CANCELLATION_REASONS)
        and min(probabilities.values()) > 0
    )
    assert max(probabilities, key=probabilities.get) == "Traffic Delay"


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_delivery_time,
        queries.predict_cancellation,
        queries.predict_cancellation_reason,
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query
):
    label_overrides = {
        "order_status": "Cancelled",
        "cancellation_reason": "Traffic Delay",
        "delivery_time_min": "777.0",
    }
    rows = [
        {**row, **label_overrides} if row["order_date"] >= HOLDOUT_START else row
        for row in read_rows(awkward_dir, "delivery_orders")
    ]

    original, altered = (
        {row[:-2]: row[-1] for row in values(query(spark, data_dir))}
        for data_dir in (awkward_dir, write_tables(tmp_path, {"delivery_orders": rows}))
    )

    assert original and original == pytest.approx(
        {key: altered[key] for key in original}, rel=1e-9
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily_counts = load_orders(sample_dir).groupby(["city", "order_date"]).size()

    result = queries.forecast_city_orders(spark, sample_dir).toPandas()

    city_days = list(zip(result.city, result.order_date))
    naive_forecast = [
        daily_counts.get((city, HOLDOUT_START + timedelta(day.weekday() - 7)), 0)
        for city, day in city_days
    ]
    assert (
        len(set(city_days))
        == len(city_days)
        == 28 * len({city for city, day in daily_counts.index if day < HOLDOUT_START})
    )
    assert result.actual_orders.tolist() == [
        daily_counts.get(key, 0) for key in city_days
    ]
    total_abs_error = (result.forecast_orders - result.actual_orders).abs().sum()
    assert total_abs_error < 0.9 * (naive_forecast - result.actual_orders).abs().sum()
    assert result.forecast_orders.sum() == pytest.approx(
        result.actual_orders.sum(), rel=0.1
    )


def test_forecast_learns_weekday_and_festival_effects_from_history_only(spark):
    past_festival = date(2026, 5, 20)
    upcoming_festival = date(2026, 6, 2)
    history_dates = [HOLDOUT_START - timedelta(offset) for offset in range(1, 29)]
    rows = [
        row
        for day in history_dates
        for row in make_order_group(
            3 if day == past_festival else 1 + (day.weekday() == 6), order_date=day
        )
    ]
    rows += make_order_group(50, order_date=HOLDOUT_START) + [
        order(order_date=HOLDOUT_START, city="Newcomer")
    ]
    calendar_df = make_df(
        spark,
        [
            {"festival_date": day}
            for day in (past_festival, upcoming_festival, upcoming_festival)
        ],
        "festival_calendar",
    )

    forecast_df = forecast.forecast_city_orders(
        make_df(spark, rows), calendar_df, HOLDOUT_START, days=7
    ).orderBy("order_date")

    actual, predicted = zip(*values(forecast_df, "actual_orders", "forecast_orders"))
    assert actual == (50, 0, 0, 0, 0, 0, 0)
    assert predicted == pytest.approx((1, 3, 1, 1, 1, 1, 2))


def test_rule_tree_recovers_known_interaction_as_valid_sql_predicates(spark):
    rows = []
    for weather, distance in product(
        ("Fog", "Sandy's", "Sunny", None), ("2.00", "8.50", None)
    ):
        is_risky = weather in ("Fog", "Sandy's") and distance == "8.50"
        rows += make_order_group(
            200,
            150 if is_risky else 10,
            weather_conditions=weather,
            distance_km=distance,
        )
    orders_df = make_df(spark, rows)

    learned_rules = rule_tree.learn_rules(orders_df)

    assert (
        learned_rules[0].predicate
        == "distance_km >= 8 and weather_conditions in ('Fog', 'Sandy\\'s')"
    )
    assert [rule.cancelled / rule.orders for rule in learned_rules] == [
        0.75,
        0.05,
        0.05,
    ]
    match_counts = orders_df.select(
        *(count_if(expr(rule.predicate)) for rule in learned_rules)
    ).first()
    assert list(match_counts) == [rule.orders for rule in learned_rules] and sum(
        match_counts
    ) == len(rows)


def test_rule_tree_separates_high_and_low_risk_on_holdout(spark, sample_dir):
    orders_df = read_orders(spark, sample_dir)
    is_train = col("order_date") < HOLDOUT_START
    report = rule_tree.rule_report(
        spark,
        rule_tree.learn_rules(orders_df.where(is_train)),
        orders_df.where(~is_train),
    )
    report = report.toPandas().astype({"holdout_rate_pct": float})

    def compute_holdout_rate(selected_rules):
        return np.average(
            selected_rules.holdout_rate_pct, weights=selected_rules.holdout_orders
        )

    assert 2 <= len(report) <= 8
    assert report.total_orders.sum() + report.holdout_orders.sum() == len(
        load_orders(sample_dir)
    )
    assert compute_holdout_rate(report[report.lift > 1]) > 1.5 * compute_holdout_rate(
        report[report.lift <= 1]
    )


def test_rule_tree_query_trains_on_all_orders_regardless_of_date(spark, tmp_path):
    rows = make_order_group(
        200, 120, order_date="2031-01-01", festival="Yes"
    ) + make_order_group(300, 9, order_date="2031-01-01")
    report_df = queries.cancellation_rule_tree(
        spark, write_tables(tmp_path, {"delivery_orders": rows})
    )
    assert values(report_df, "rule", "total_orders", "cancellation_rate_pct") == [
        ('festival is "Yes"', 200, 60),
        ('festival is not "Yes"', 300, 3),
    ]


@pytest.mark.parametrize("age_days", [200, 300_000])
def test_forecast_handles_stale_history(spark, age_days):
    history_dates = [
        HOLDOUT_START - timedelta(age_days + offset) for offset in range(21)
    ]
    rows = [
        row
        for day in history_dates
        for row in make_order_group(3, order_date=day)
        + [order(order_date=day, city="Delhi")]
    ]
    forecast_df = forecast.forecast_city_orders(
        make_df(spark, rows), make_df(spark, [], "festival_calendar"), HOLDOUT_START, 7
    )
    assert values(forecast_df.orderBy("city"), "forecast_orders") == pytest.approx(
        [1] * 7 + [3] * 7
    )


def test_models_retain_all_terms_of_high_cardinality_feature(spark, as_if_large):
    rows = [order(city=f"Town {i}") for i in range(4200)] + make_order_group(
        900, 450, city="Big", delivery_time_min=60
    )
    train_df = make_df(spark, rows)
    test_df = make_df(spark, [order(city="Big"), order(city="Town 7")])

    time_model = prediction.train_delivery_time(train_df)
    risk_model = prediction.train_cancellation(train_df)

    assert [
        model.where("term like 'place=%'").count() for model in (time_model, risk_model)
    ] == [4201, 4201]
    predicted_times = sorted(
        values(
            prediction.predict_delivery_time(test_df, time_model), "predicted_time_min"
        )
    )
    low_risk, high_risk = sorted(
        values(
            prediction.predict_cancellation(test_df, risk_model),
            "cancellation_probability",
        )
    )
    assert (
        predicted_times == pytest.approx([30, 60], abs=1)
        and low_risk < 0.05
        and high_risk > 0.3
    )
