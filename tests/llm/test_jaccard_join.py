import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg.llm import jaccard_join
from lastleg.llm.components import connected_components
from lastleg.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from lastleg.llm.overlap import overlap_upper_bound, verified_overlap
from lastleg.llm.shingles import build_ranked_sets
from lastleg.llm.words import WORD_PATTERN
from tests.llm.corpus import (
    to_multiset,
    edge_case_texts,
    random_text,
    make_texts_df,
    with_conflicting_columns,
)


def shingles(text, width):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def label_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(
                    components[src] | components[dst], components[src] | components[dst]
                )
            )
    return components


def brute_force_clusters(rows, width, threshold_percent):
    sets = [shingles(text, width) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if sets[i]
        and 100 * len(sets[i] & sets[j]) >= threshold_percent * len(sets[i] | sets[j])
    ]
    for i, component in label_components(range(len(rows)), edges).items():
        yield rows[i][0], len(sets[i]), min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        ), len(component)


def make_near_duplicate_texts(count, vocab_size):
    """Generate texts by mutating earlier ones, producing transitive matches and many pairs near the threshold."""
    rng = random.Random(1)
    texts = [
        [f"w{rng.randrange(vocab_size)}" for _ in range(length)]
        for length in (3, 12, 40, 90)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = [
                f"W{rng.randrange(vocab_size)}" for _ in range(rng.randrange(3))
            ]
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@pytest.fixture
def tiny_portions(monkeypatch):
    monkeypatch.setattr("lastleg.llm.shingles.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("lastleg.llm.shingles.BUCKET_TEXT_BYTES", 30_000)
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 2)


@pytest.fixture
def checked(monkeypatch):
    """Record the candidate pairs passed to the verification step."""
    pairs, original_verify = [], jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda candidates, *args: pairs.extend(candidates.collect())
        or original_verify(candidates, *args),
    )
    return pairs


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.sets(st.integers(0, 24), min_size=1),
    st.sets(st.integers(0, 24)),
    st.integers(1, 100),
)
def test_overlap_filters_agree_with_exact_jaccard(left, changes, threshold_percent):
    right = left ^ changes or left
    arrays = np.array(sorted(left)), np.array(sorted(right))
    is_similar = 100 * len(left & right) >= threshold_percent * len(left | right)
    assert overlap_upper_bound(*arrays) >= len(left & right)
    assert verified_overlap(
        arrays[0], len(left), arrays[1], len(right), threshold_percent
    ) == is_similar * len(left & right)


@pytest.mark.parametrize("width, percent, vocabulary", [(5, 75, 500), (1, 85, 40)])
def test_similarity_groups_match_brute_force(
    spark, tiny_portions, checked, width, percent, vocabulary
):
    rows = make_near_duplicate_texts(300, vocabulary) + edge_case_texts()
    groups = find_similarity_groups(
        with_conflicting_columns(make_texts_df(spark, rows)), width, percent
    )
    assert to_multiset(groups.collect()) == to_multiset(
        brute_force_clusters(rows, width, percent)
    )
    assert len(checked) == len(set(checked))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tiny_portions):
    rows = make_near_duplicate_texts(200, 60)
    representatives = {
        shingles(text, 2): doc_id for doc_id, text in sorted(rows, reverse=True) if text
    }
    expected = [
        (
            *sorted((representatives[left], representatives[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(representatives, 2)
        if 4 * len(left & right) >= 3 * len(left | right)
    ]
    pairs, membership = find_similar_pairs(make_texts_df(spark, rows), width=2)
    assert any(jaccard == 0.75 for *_, jaccard in expected)
    assert to_multiset(pairs.collect()) == to_multiset(expected)
    representative_by_id = dict(membership.collect())
    assert all(
        representative_by_id.get(doc_id, doc_id) == representatives[shingles(text, 2)]
        for doc_id, text in rows
        if text
    )


def test_large_cluster_verifies_linear_number_of_pairs_without_repeats(spark, checked):
    rows = [(i, f"{random_text(0, 80)} own{i}") for i in range(1000)] + [
        (i, random_text(0, 80)) for i in range(1000, 1500)
    ]

    assert {
        row.component_id
        for row in find_similarity_groups(make_texts_df(spark, rows)).collect()
    } == {0}
    assert len(checked) == len(set(checked)) == 1000


def test_clusters_with_repeated_edits_and_shared_shingles_avoid_all_pairs_verification(
    spark, checked
):
    rng = random.Random(0)
    words = random_text(0, 150).split()
    deletions = (rng.sample(range(150), rng.randint(1, 3)) for _ in range(2000))
    texts = [
        " ".join(word for position, word in enumerate(words) if position not in deleted)
        for deleted in deletions
    ]
    rows = enumerate(texts + [" ".join([*words[:80], f"own{i}"]) for i in range(1000)])

    assert {
        row.component_id
        for row in find_similarity_groups(make_texts_df(spark, rows)).collect()
    } == {0, 2000}
    assert len(checked) == len(set(checked)) < 15_000


def test_keeps_first_full_row_per_group(spark):
    text = random_text(1, 60)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (2, "other"),
        (None, text.upper()),
        (7, None),
        (8, None),
    ]
    documents = with_conflicting_columns(make_texts_df(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_multiset(row[:2] for row in deduplicated.collect()) == to_multiset(
        [(2, f"{text} more"), (2, "other"), (7, None), (8, None)]
    )


def test_texts_are_shuffled_once(spark, sample_dir, tiny_portions):
    ranked_sets = build_ranked_sets(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 5, 75
    )
    ranked_sets.collect()
    plan = (
        ranked_sets._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("- Exchange"),
    ) == (1, 1, 3)


def test_small_graph_is_not_coalesced_to_single_partition(spark, as_if_large):
    components = connected_components(spark.range(200).selectExpr("id", "id + 200"))
    assert components.selectExpr("spark_partition_id()").distinct().count() > 1
    labels = dict(components.collect())
    assert len(labels) == 400 and all(
        labels[node] == labels[node + 200] in (node, node + 200) for node in range(200)
    )


def test_graph_contraction_handles_long_paths_and_large_stars(spark):
    edges = (
        [(i, i + 1) for i in range(150) if i != 70]
        + [(1000, 1000 + i) for i in range(300)]
        + [(-1, -2), (-2, -1)]
    )
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    expected = label_components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    assert all(
        labels[node] in component and labels[node] == labels[min(component)]
        for node, component in expected.items()
    )
