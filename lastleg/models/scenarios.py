"""What-if analysis: rescore historical orders under alternative operating conditions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lastleg.functions.numbers import ratio
from lastleg.functions.text import quote, to_sql_literals
from lastleg.models.rules import (
    RISK_RULES,
    DELIVERY_TIME_RULES,
    RiskRules,
    DeliveryTimeRules,
)

Scenarios = Mapping[str, Mapping[str, str]]

# Maps each scenario name to its column overrides, given as SQL expressions.
SCENARIOS = {
    "one_other_delivery_at_most": {
        "multiple_deliveries": "if(multiple_deliveries > 1, 1, multiple_deliveries)"
    },
    "routed_around_jams": {
        "road_traffic_density": "if(road_traffic_density = 'Jam', 'High', road_traffic_density)"
    },
    "staffed_for_festivals": {"festival": "if(festival = 'Yes', 'No', festival)"},
}


def scenario_impact(
    orders: DataFrame,
    scenarios: Scenarios = SCENARIOS,
    risk_rules: RiskRules = RISK_RULES,
    time_rules: DeliveryTimeRules = DELIVERY_TIME_RULES,
) -> DataFrame:
    """Estimate affected orders, avoided cancellations, revenue gained and minutes saved per scenario and city.

    The metrics are expected values under the rules, so their accuracy depends on the rules' calibration.
    """
    columns = dict.fromkeys(
        column for overrides in scenarios.values() for column in overrides
    )
    override_exprs = {
        column: _scenario_case_sql(column, scenarios) for column in columns
    }
    affected_df = (
        orders.withColumns(
            {"risk_before": risk_rules.risk(), "minutes_before": time_rules.minutes()}
        )
        .selectExpr("*", f"explode(array({to_sql_literals(scenarios)})) as scenario")
        .filter(
            " or ".join(
                f"not ({column} <=> {sql})" for column, sql in override_exprs.items()
            )
        )
        .withColumns({column: expr(sql) for column, sql in override_exprs.items()})
    )
    savings = {
        "risk_saved": col("risk_before") - risk_rules.risk(),
        "time_saved": col("minutes_before") - time_rules.minutes(),
    }
    return (
        affected_df.withColumns(savings)
        .groupBy("scenario", "city")
        .agg(
            expr("count(*) as affected_orders"),
            expr("sum(risk_saved) as cancellations_avoided"),
            expr("round(sum(risk_saved * order_value_inr), 2) as revenue_gained_inr"),
            ratio("sum(time_saved)", "count(time_saved)", 1).alias("avg_minutes_saved"),
        )
    )


def _scenario_case_sql(column: str, scenarios: Scenarios) -> str:
    when_clauses = (
        f"when {quote(name)} then {overrides[column]}"
        for name, overrides in scenarios.items()
        if column in overrides
    )
    return f"case scenario {' '.join(when_clauses)} else {column} end"
