"""Additive scorecard models that assign points to each value of each order attribute.

Training data is pre-aggregated to one weighted row per combination of values, so MLlib's iterations never rescan
the orders. A model is a human-readable table of ``outcome``, ``term`` and ``points``, which scoring joins to the
orders. A term is ``attribute=value``, the attribute name alone for a null, or ``base`` for the intercept.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from lastleg.functions.text import category_position, quote
from lastleg.operators.staging import broadcast_if_small, checkpoint_measured

Attributes = Mapping[str, str]

# MLlib's maximum vector size; the default vocabulary size would drop terms.
_MAX_VOCAB_SIZE = 2**31 - 1
_INTERCEPT_TERM = "base"
_MODEL_SCHEMA = pa.schema(
    [("outcome", pa.string()), ("term", pa.string()), ("points", pa.float64())]
)


def fit_scorecard(
    train_df: DataFrame,
    attributes: Attributes,
    outcome: str,
    family: str,
    shrinkage: float,
) -> DataFrame:
    """Fit a scorecard for the numeric ``outcome``: its value if ``family`` is ``gaussian``, log odds if ``binomial``.

    ``attributes`` maps names to SQL expressions. ``shrinkage`` is the L2 penalty, roughly in units of orders.
    """
    labelled_df = train_df.selectExpr("*", f"double({outcome}) as label")
    if family == "binomial":
        weighted_df = _aggregate_by_attributes(
            labelled_df, attributes, ["label"], []
        ).unionByName(_laplace_pseudocounts(train_df, 2))
    else:
        weighted_df = _aggregate_by_attributes(
            labelled_df, attributes, [], ["avg(label) as label"]
        )
    weighted_df, metrics = checkpoint_measured(
        weighted_df, orders="sum(orders)", terms="sum(array_size(terms))"
    )
    if not metrics["terms"]:
        return _build_model_table(train_df, [], {outcome: [0.0]})
    terms, features_df = _vectorize_terms(weighted_df)
    estimator_cls = {"gaussian": LinearRegression, "binomial": LogisticRegression}[
        family
    ]
    model = estimator_cls(
        weightCol="orders",
        regParam=shrinkage / metrics["orders"],
        standardization=False,
    ).fit(features_df)
    return _build_model_table(
        train_df, terms, {outcome: [model.intercept, *model.coefficients.toArray()]}
    )


def fit_choice_scorecard(
    train_df: DataFrame,
    attributes: Attributes,
    label_col: str,
    classes: Sequence[str],
    shrinkage: float,
) -> DataFrame:
    """Fit a multinomial scorecard over ``classes``. A class's points are its log probability up to a constant."""
    labelled_df = train_df.selectExpr(
        "*", f"{category_position(label_col, classes)} - 1D as label"
    ).filter("label is not null")
    prior = _laplace_pseudocounts(train_df, len(classes))
    weighted_df, metrics = checkpoint_measured(
        _aggregate_by_attributes(labelled_df, attributes, ["label"], []).unionByName(
            prior
        ),
        orders="sum(orders)",
    )
    if metrics["row_count"] == len(classes):
        return _build_model_table(train_df, [], dict.fromkeys(classes, [0.0]))
    terms, features_df = _vectorize_terms(weighted_df)
    model = LogisticRegression(
        family="multinomial", weightCol="orders", regParam=shrinkage / metrics["orders"]
    ).fit(features_df)
    class_params = zip(
        classes, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )
    return _build_model_table(
        train_df,
        terms,
        {label: [intercept, *points] for label, intercept, points in class_params},
    )


def with_scores(
    orders: DataFrame,
    model: DataFrame,
    attributes: Attributes,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Add a score column per outcome, named according to ``output_cols``. Values unseen in training contribute 0."""
    outcome_points = (
        expr(f"sum(if(outcome = {quote(outcome)}, points, 0))")
        for outcome in output_cols
    )
    lookup = broadcast_if_small(
        model.groupBy("term").agg(array(*outcome_points).alias("points"))
    )
    intercepts = lookup.filter(col("term") == _INTERCEPT_TERM).first().points
    terms = {name: _term_sql(name, sql) for name, sql in attributes.items()}
    scored_df = orders
    for name, term in terms.items():
        scored_df = scored_df.join(
            lookup.toDF(f"_term_{name}", f"_points_{name}"),
            expr(f"_term_{name} = {term}"),
            "left",
        )
    score_exprs = (
        " + ".join(
            [
                f"{intercepts[index]}D",
                *(f"coalesce(_points_{name}[{index}], 0)" for name in terms),
            ]
        )
        + f" as {column}"
        for index, column in enumerate(output_cols.values())
    )
    return scored_df.selectExpr(*orders.columns, *score_exprs)


def _laplace_pseudocounts(df: DataFrame, num_labels: int) -> DataFrame:
    """Return one pseudo-observation per label (Laplace smoothing), so no label gets zero probability."""
    return df.sparkSession.range(0, num_labels, numPartitions=1).selectExpr(
        "cast(array() as array<string>) as terms", "double(id) as label", "1L as orders"
    )


def _term_sql(name: str, value_sql: str) -> str:
    return f"concat_ws('=', {quote(name)}, string({value_sql}))"


def _aggregate_by_attributes(
    df: DataFrame,
    attributes: Attributes,
    keys: Sequence[str],
    aggregates: Sequence[str],
) -> DataFrame:
    attribute_cols = [expr(f"{sql} as {name}") for name, sql in attributes.items()]
    aggregated_df = df.groupBy(*attribute_cols, *keys).agg(
        *map(expr, ["count(*) as orders", *aggregates])
    )
    terms = ", ".join(_term_sql(name, name) for name in attributes)
    return aggregated_df.selectExpr(
        f"array({terms}) as terms", *aggregated_df.columns[len(attributes) :]
    )


def _vectorize_terms(df: DataFrame) -> tuple[list[str], DataFrame]:
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    ).fit(df)
    return vectorizer.vocabulary, vectorizer.transform(df)


def _build_model_table(
    df: DataFrame, terms: Sequence[str], points: Mapping[str, Sequence[float]]
) -> DataFrame:
    rows = [
        {"outcome": outcome, "term": term, "points": float(value)}
        for outcome, values in points.items()
        for term, value in zip([_INTERCEPT_TERM, *terms], values, strict=True)
    ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _MODEL_SCHEMA))
