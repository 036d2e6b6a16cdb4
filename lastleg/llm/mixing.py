"""Resample sources to target mixture weights using only DataFrame operations.

Sizes are aggregated per source, weights are converted to target sizes and sampling rates, and each document is emitted
``floor(rate)`` times plus once more with probability ``rate - floor(rate)``. Sampling variance can leave a small source
far from its target, so each source may use the best of several seeds. Sources can be high-cardinality (e.g. web hosts),
so they are never collected to the driver, and their table is broadcast only if its measured size is small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
)

from lastleg.llm.rows import wrap_rows
from lastleg.llm.words import WORD_PATTERN
from lastleg.operators.joins import join_null_safe
from lastleg.operators.ranking import running_totals
from lastleg.operators.staging import broadcast_if_small, checkpoint_measured

_SAMPLING_RESOLUTION = 2**52


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def document_sizes(documents: DataFrame) -> DataFrame:
    """Select the columns needed to plan a mix: ``doc_id``, ``source`` and ``size`` in words."""
    return documents.select("doc_id", "source", word_count().alias("size"))


def source_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (word count by default) per ``source`` as ``source_size``. Null sources form their own group."""
    total = F.sum(word_count() if size is None else size)
    return documents.groupBy("source").agg(coalesce(total, lit(0)).alias("source_size"))


def assign_weights_by_name(
    sizes: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column by looking up each source's name in ``weights``."""
    weight_cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return sizes.withColumn("weight", coalesce(*weight_cases, lit(float(default))))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column assigned round-robin from ``cycle``, with sources in code point order, nulls last."""
    sizes, metrics = checkpoint_measured(sizes)
    ranked = running_totals(
        sizes,
        ["source IS NULL", "source"],
        {"place": "1"},
        row_count=metrics["row_count"],
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        *sizes.columns,
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def plan_mix(
    weighted_sources: DataFrame, budget: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Compute each source's ``target`` size and sampling ``rate``.

    ``budget`` times the total size is allocated in proportion to weight. Each target is capped at ``max_rate`` times
    its source's size, and the excess is redistributed until no source exceeds its cap. A source that is empty or has
    no positive weight gets a target and rate of 0.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError("budget must not be negative, and max_rate must be positive")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources, totals = checkpoint_measured(
        weighted_sources.select("source", "source_size", weight.alias("weight")),
        size="coalesce(sum(source_size), 0)",
        weighted_size="coalesce(sum(if(weight > 0, source_size, 0)), 0)",
    )

    # Sources reach their cap in order of size / weight. Each row assumes that exactly the sources after it are capped.
    # A wrong cutoff underestimates the allocation per unit of weight, so the maximum over all rows is the correct one.
    uncapped_totals = running_totals(
        sources.filter("weight > 0"),
        ["-source_size / weight", "source"],
        {"open_size": "source_size", "open_weight": "weight"},
        row_count=totals["row_count"],
    )
    remaining_budget = float(budget * totals["size"]) - float(max_rate) * (
        totals["weighted_size"] - col("open_size")
    )
    target_per_weight = (
        uncapped_totals.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )

    target = least(
        col("source_size") * float(max_rate), col("weight") * target_per_weight
    )
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def choose_seeds(
    plan: DataFrame, doc_sizes: DataFrame, seeds: Sequence[int] = range(32)
) -> DataFrame:
    """Add to each source in ``plan`` the ``seed`` whose sample is closest to its target. Ties go to the lowest seed.

    ``doc_sizes`` has the schema of :func:`document_sizes`. All ``seeds`` are evaluated in a single pass that shuffles
    one row per task and source. The sampling error is roughly inversely proportional to the number of seeds.
    """
    with_rates = join_null_safe(
        doc_sizes.select("doc_id", "source", "size"),
        _select_rates(plan, "target"),
        ["source"],
    )
    trials = (
        f"struct(abs(sum(size * {_copy_count_sql(f'{seed}L')}) - target) AS miss, {seed}L AS seed)"
        for seed in seeds
    )
    best_seeds = with_rates.groupBy("source", "target").agg(
        expr(f"array_min(array({', '.join(trials)})).seed AS seed")
    )
    return join_null_safe(
        plan.drop("seed"), best_seeds.drop("target"), ["source"], "left"
    ).fillna({"seed": min(seeds)})


def mix_sources(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Upsample or downsample ``documents`` at each source's ``rate`` in ``plan``, leaving row contents unchanged.

    The extra copy is sampled by hashing ``doc_id`` with the plan's per-source seed, or ``seed`` if the plan has none.
    Sampling is therefore deterministic across reruns and task retries, and rows of a source with the same id, or a
    null id, get the same number of copies. Sources missing from the plan are dropped. A small plan is broadcast, so no
    documents are shuffled; otherwise adaptive query execution handles join skew from a dominant source.
    """
    seeded_plan = plan if "seed" in plan.columns else plan.withColumn("seed", lit(seed))
    rows = wrap_rows(documents, source=col("source"), doc_id=col("doc_id"))
    with_rates = join_null_safe(rows, _select_rates(seeded_plan, "seed"), ["source"])
    return with_rates.selectExpr(
        "row", f"explode(array_repeat(0, {_copy_count_sql('bigint(seed)')}))"
    ).select("row.*")


def _select_rates(plan: DataFrame, *extra_columns: str) -> DataFrame:
    return broadcast_if_small(plan.select("source", "rate", *extra_columns))


def _copy_count_sql(seed: str) -> str:
    """Build the SQL expression for the number of copies to emit, given the ``doc_id`` and ``rate`` columns."""
    uniform_sql = f"pmod(xxhash64({seed}, doc_id), {_SAMPLING_RESOLUTION}) / {_SAMPLING_RESOLUTION}"
    return f"(int(floor(rate)) + int({uniform_sql} < rate - floor(rate)))"
