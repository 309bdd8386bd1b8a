"""Mix sources to target weights with pivotal sampling, using only built-in Spark functions.

A source with a sampling rate of 1.3 contributes every document once, and again with probability
0.3. Independent draws would miss the target by many documents. The pivotal method (Deville and
Tillé, 1998) instead transfers size-weighted inclusion probability between two undecided documents
until one is selected or rejected. This preserves each document's overall inclusion probability and
their expected total size. The undecided document moves up a reduction tree, so each source ends up
within one document of its target.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.llm.joins import ROW_KEY, select_with_row_key, left_join_on_row_key
from wickcast.llm.text import WORD_PATTERN, count_matches, let
from wickcast.session import broadcast_if_small, materialize
from wickcast.settings import SEED

# ``monotonically_increasing_id`` starts partition ``n`` at ``n`` times this value.
_IDS_PER_PARTITION = 2**33


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with NULL last.
    """
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    sources = materialize(sources.withColumn("row_id", F.monotonically_increasing_id()))
    partition_id = F.expr(f"int(row_id div {_IDS_PER_PARTITION})")
    counts = dict(sources.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
    )
    source_index = (
        F.lit(list(offsets))[partition_id] + F.col("row_id") % _IDS_PER_PARTITION
    )
    weight = F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = SEED,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many ``copies`` of each row to sample and the resulting word count (``taken``).

    A total of ``budget`` times the corpus word count is allocated to sources by their ``weight`` in
    ``weights``. Each ``target`` is capped at ``max_repeats`` times the ``source_size``, and the
    excess is redistributed to the other sources. The plan is deterministic for the same rows,
    ``seed`` and ``fan_in``, regardless of partitioning.

    NULL is a regular source, and a source without a positive weight contributes nothing. A NULL or
    empty text has ``size`` 0 and no copies. Long texts are never truncated. Identical rows each
    count and get the same number of copies; NULL or duplicate ids are allowed. Other columns are
    ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("the reduction tree needs a fan-in of two or more")
    doc_sizes = materialize(
        select_with_row_key(
            docs, "source", count_matches("text", WORD_PATTERN).alias("size")
        )
    )
    targets = compute_source_targets(doc_sizes, weights, budget, max_repeats)
    n_sources, max_source_docs = targets.selectExpr(
        "count(*)", "ifnull(max(documents), 0)"
    ).first()
    lookup = broadcast_if_small(
        targets.withColumnRenamed("source", "of_source"), rows=n_sources
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = doc_sizes.join(lookup, F.expr("source <=> of_source")).withColumn(
        "rate", rate
    )

    rounded_up = _pivotal_sample(doc_rates, max_source_docs, seed, fan_in).toDF(
        "extra_hash", "extra_id"
    )
    copies = F.floor("rate") + F.col("extra_hash").isNotNull().cast("long")
    return (
        doc_rates.join(
            rounded_up, F.expr("row_hash = extra_hash AND doc_id <=> extra_id"), "left"
        )
        .select(
            *ROW_KEY, "source", "size", "source_size", "target", copies.alias("copies")
        )
        .withColumn("taken", F.expr("size * copies"))
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its ``copies`` in ``plan_mix(docs, ...)``."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("plan.copies").cast("int")))
    joined = left_join_on_row_key(docs, plan=plan.select(*ROW_KEY, "copies").distinct())
    return joined.select(F.struct("doc.*").alias("row"), copies).select("row.*")


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Return the ``documents`` count, ``source_size`` and ``target`` word count of each source.

    Each iteration caps the sources that exceed their limit and redistributes the remaining budget.
    This is Newton's method on words per unit of weight, so it converges in few iterations even with
    very many sources.
    """
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
        .join(weights, F.expr("source <=> weighed"), "left")
        # Use decimals because, unlike doubles, their sum does not depend on row order.
        .withColumn("weight", F.greatest("weight", F.lit(0)).cast("decimal(38, 18)"))
    )
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight").cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = uncapped_weight and (
            budget * total_words - max_repeats * capped_words
        ) / float(uncapped_weight)
        if not next_estimate or next_estimate <= words_per_weight:
            target = F.least(cap, weight * words_per_weight)
            return sources.select(
                "source", "documents", "source_size", target.alias("target")
            )
        words_per_weight = next_estimate


def _pivotal_sample(
    doc_rates: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Select the documents whose fractional ``rate`` is rounded up.

    ``max_source_docs`` determines the height of the reduction tree.
    """
    sample_hash = F.xxhash64(F.lit(seed), F.coalesce("doc_id", "row_hash"), "size")
    unit = F.struct(
        sample_hash.alias("lot"),
        F.struct(*ROW_KEY).alias("key"),
        F.expr("double(rows * size)").alias("size"),
        F.expr("rows * size * (rate - floor(rate))").alias("expected"),
    )
    leaf_id = F.pmod(sample_hash, F.ceil(F.col("documents") / fan_in))
    undecided = (
        doc_rates.filter("rate > floor(rate)")
        .groupBy(*ROW_KEY, "source", "documents", "size", "rate")
        .agg(F.count("*").alias("rows"))
        .select("source", leaf_id.alias("node"), unit.alias("unit"))
    )
    selected, level = [], 0
    while level == 0 or fan_in**level < max_source_docs:
        level += 1
        node_seed = F.xxhash64(F.lit(seed), F.lit(level), "source", "node")
        nodes = materialize(
            undecided.groupBy("source", "node")
            .agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select(
                "source",
                "node",
                _run_pivotal_round(F.col("units"), node_seed).alias("outcome"),
            )
        )
        selected.append(nodes.select(F.inline("outcome.winners")))
        undecided = nodes.selectExpr(
            "source", f"node div {fan_in} AS node", "outcome.unit AS unit"
        )
    is_selected = _deterministic_uniform(F.lit(seed), F.col("source")) * F.col(
        "unit.size"
    ) < F.col("unit.expected")
    return reduce(
        DataFrame.unionByName,
        selected,
        undecided.filter(is_selected).select("unit.key.*"),
    )


def _run_pivotal_round(units: Column, node_seed: Column) -> Column:
    """Run sequential pivotal sampling over the units of one tree node.

    Return a struct of the selected keys (``winners``) and the remaining undecided ``unit``.
    """

    def make_state(unit: Column, selected_keys: Column) -> Column:
        return F.struct(unit.alias("unit"), selected_keys.alias("winners"))

    def apply_pivotal_step(acc: Column, index: Column) -> Column:
        pivot = acc["unit"]
        candidate = units[index]
        selected_keys = acc["winners"]

        def redistribute(total: Column) -> Column:
            def transfer(recipient: Column, donor: Column) -> Column:
                recipient_selected = make_state(
                    donor.withField("expected", total - recipient["size"]),
                    F.concat(selected_keys, F.array(recipient["key"])),
                )
                donor_rejected = make_state(
                    recipient.withField("expected", total), selected_keys
                )
                return F.when(total >= recipient["size"], recipient_selected).otherwise(
                    donor_rejected
                )

            upper = F.least(pivot["size"], total)
            lower = F.greatest(total - candidate["size"], F.lit(0.0))
            pivot_receives = (
                _deterministic_uniform(node_seed, index) * (upper - lower)
                < pivot["expected"] - lower
            )
            return F.when(pivot_receives, transfer(pivot, candidate)).otherwise(
                transfer(candidate, pivot)
            )

        return F.when(index == 0, acc).otherwise(
            let(pivot["expected"] + candidate["expected"], redistribute)
        )

    indices = F.sequence(F.lit(0), F.size(units) - 1)
    return F.aggregate(
        indices, make_state(units[0], F.slice(units["key"], 1, 0)), apply_pivotal_step
    )


def _deterministic_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
