import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lastleg.llm.mixing import (
    choose_seeds,
    assign_cyclic_weights,
    mix_sources,
    assign_weights_by_name,
    plan_mix,
    source_sizes,
)
from lastleg.llm.queries import source_mix
from lastleg.llm.words import WORD_PATTERN
from tests.llm.corpus import to_multiset, read_rows, with_conflicting_columns


def reference_allocation(sizes, weight_cycle, budget, max_rate):
    """Allocate the budget by weight, repeatedly capping sources at ``max_rate`` and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)]
        for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        budget_per_weight = (budget * sum(sizes.values()) - sum(targets.values())) / (
            sum(weights.values()) or 1
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > max_rate * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, max_rate * sizes[source]
            )
    return targets


@pytest.mark.parametrize(
    "cycle, budget", [((3, 1, 2), 1.5), ((1, 0, 5), 0.3), ((1, 2), 9)]
)
def test_targets_match_reference_allocation_for_many_sources(
    spark, as_if_large, cycle, budget
):
    rng = random.Random(0)
    names = [None, "", "Z", "é", "\uffff", "𝔘", *(f"host{i}" for i in range(200))]
    sizes = {name: rng.choice([0, 10, 10, rng.randrange(5000)]) for name in names}
    sizes_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size bigint"
    )
    plan = plan_mix(assign_cyclic_weights(sizes_df, cycle), budget, 2)
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(
        reference_allocation(sizes, cycle, budget, 2)
    )


def test_documents_are_sampled_at_source_rate_regardless_of_partitioning(spark):
    documents = with_conflicting_columns(
        spark.range(9000).selectExpr(
            "id doc_id", "'a b' text", "array('x', 'y', NULL)[id % 3] source"
        )
    )
    plan = plan_mix(
        assign_weights_by_name(source_sizes(documents), {"x": 2.6, None: 0.4})
    )
    mixed = mix_sources(documents, plan)
    rows = mixed.collect()
    copy_counts = Counter(row.doc_id for row in rows)

    assert mixed.columns == documents.columns and {row.rate for row in rows} == {"own"}
    assert [{copy_counts[i] for i in range(start, 9000, 3)} for start in range(3)] == [
        {2, 3},
        {0},
        {0, 1},
    ]
    assert Counter(row.source for row in rows) == pytest.approx(
        {"x": 7800, None: 1200}, abs=100
    )
    assert to_multiset(
        mix_sources(documents.repartition(7), plan).collect()
    ) == to_multiset(rows)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning",
        mixed._jdf.queryExecution().executedPlan().toString(),
    )


def test_choose_seeds_minimises_target_error_per_source(spark):
    documents = spark.range(90).selectExpr(
        "id doc_id", "array('x', 'y', NULL)[id % 3] source", "id * id size"
    )
    plan = plan_mix(
        assign_weights_by_name(
            source_sizes(documents, col("size")), {"x": 1.6, "y": 0.9, None: 0.5}
        )
    )
    targets = {row.source: row.target for row in plan.collect()}

    def compute_errors(mixed):
        return {
            source: abs(sampled_size - targets[source])
            for source, sampled_size in mixed.groupBy("source").sum("size").collect()
        }

    errors_per_seed = [
        compute_errors(mix_sources(documents, plan, seed)) for seed in (3, 4, 5)
    ]
    best_errors = compute_errors(
        mix_sources(documents, choose_seeds(plan, documents, (3, 4, 5)))
    )
    assert best_errors == {
        source: min(errors[source] for errors in errors_per_seed) for source in targets
    }


def test_small_sources_are_sampled_within_tolerance_of_targets(spark, sample_dir):
    source_totals = (
        source_mix(spark, sample_dir).groupBy("source", "target").sum("taken").collect()
    )
    assert all(
        word_count == pytest.approx(target, rel=0.03)
        for _, target, word_count in source_totals
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir"])
def test_query_reports_sizes_targets_and_sampled_word_counts(request, spark, data):
    data_dir = request.getfixturevalue(data)
    documents = read_rows(data_dir, "documents")
    doc_sizes = [
        (d["doc_id"], len(re.findall(WORD_PATTERN, d["text"] or "")), d["source"])
        for d in documents
    ]
    sizes = Counter()
    for _, size, source in doc_sizes:
        sizes[source] += size
    rows = source_mix(spark, data_dir).collect()

    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, size, sizes[source]) for doc_id, size, source in doc_sizes
    )
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_allocation(sizes, (3, 1, 2), 1.5, 2)
    )
    assert all(
        row.taken == row.size * row.copies
        and abs(row.copies - row.target / (row.source_size or 1)) < 1
        for row in rows
    )
