import random
from collections import Counter

import pytest

from tests.builders import table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from wickcast.llm.mixing import apply_mix, cyclic_weights, plan_mix
from wickcast.llm.queries import source_mix
from wickcast.session import session_defaults

WEIGHTS_SCHEMA = "source string, weight double"


def reference_source_targets(sizes, weights, total, cap):
    """Allocate ``total`` by weight, repeatedly capping sources and redistributing the excess."""
    targets = {}
    while uncapped := sizes.keys() - targets.keys():
        per_weight = (total - sum(targets.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name for name in uncapped if weights[name] * per_weight > cap * sizes[name]
        }
        if not over_cap:
            return targets | {name: weights[name] * per_weight for name in uncapped}
        targets |= {name: cap * sizes[name] for name in over_cap}
    return targets


def test_default_mix_meets_every_target_within_one_document(spark, data_dir):
    mix = source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source")
    sizes = sources["size"].sum().to_dict()
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted(sizes))}
    expected = reference_source_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert sources.source_size.first().to_dict() == sizes
    assert sources.target.first().to_dict() == pytest.approx(expected)
    assert (
        (sources.taken.sum() - sources.target.first()).abs() < sources["size"].max()
    ).all()
    assert ((mix.copies - mix.target / mix.source_size).abs() < 1).all()


def test_deep_tree_preserves_total_and_inclusion_probabilities_for_any_partitioning(
    spark,
):
    rng = random.Random(0)
    docs = make_documents_df(
        spark, [(n, "w " * rng.choice([1, 30]), None, "s") for n in range(4_000)]
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("s", 1.0)])
    plan, repartitioned_plan = (
        plan_mix(df, weights, 0.3, fan_in=8).orderBy("doc_id").toPandas()
        for df in (docs, docs.repartition(3))
    )
    assert plan.equals(repartitioned_plan)
    assert abs(plan.taken.sum() - 0.3 * plan["size"].sum()) < 30
    assert list(plan.groupby("size").copies.mean()) == pytest.approx(
        [0.3, 0.3], abs=0.035
    )


def test_last_undecided_document_keeps_inclusion_probability(spark):
    pairs = [(n, "w " * (1 + 9 * (n % 2)), None, str(n // 2)) for n in range(4_000)]
    docs = make_documents_df(spark, pairs)
    plan = plan_mix(docs, cyclic_weights(docs, [1]), 0.3).toPandas()
    assert list(plan.groupby("size").copies.mean()) == pytest.approx(
        [0.3, 0.3], abs=0.035
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark, [(0, "", None, name) for name in ("é", None, "b", "Z", "b")]
    )
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "b": 2,
        "é": 1,
        None: 5,
    }


def test_many_sources_are_ranked_and_capped_across_partitions(spark):
    rng = random.Random(0)
    sizes = {f"{n:04}": int(rng.lognormvariate(2, 1.5)) for n in range(2_000)}
    docs = make_documents_df(
        spark, [(int(name), "w " * size, None, name) for name, size in sizes.items()]
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = cyclic_weights(docs, (5, 2, 1))
        targets = plan_mix(docs, weights, 1.5).select("source", "target").collect()
    expected = {name: (5, 2, 1)[int(name) % 3] for name in sizes}
    assert weights.rdd.getNumPartitions() > 1
    assert dict(weights.collect()) == expected
    assert dict(targets) == pytest.approx(
        reference_source_targets(sizes, expected, 1.5 * sum(sizes.values()), 2)
    )


def test_each_duplicate_row_is_planned_within_repeat_cap(spark):
    docs = make_documents_df(spark, 3 * [(1, "a b")])
    plan = plan_mix(docs, cyclic_weights(docs, [1]), budget=5, max_repeats=2)
    assert plan.select("size", "source_size", "taken").collect() == 3 * [(2, 6, 4)]


def test_edge_cases_and_conflicting_columns(spark):
    included = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (2, "w " * 100_000)]
    excluded = [
        (3, None),
        (4, " "),
        (5, "e", None, "unweighted"),
        (6, "", None, "empty"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, included + excluded))
    weights = table(
        spark, WEIGHTS_SCHEMA, [(None, 1.0), ("empty", 9.0), ("absent", 9.0)]
    )
    mixed = apply_mix(docs, plan_mix(docs, weights, budget=5)).collect()
    assert Counter(row[:2] for row in mixed) == Counter(2 * included)
    assert_conflicting_columns_preserved(mixed)


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, [1])).isEmpty()
