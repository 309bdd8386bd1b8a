"""ROC AUC, computed as the fraction of (up, down) pairs that a score ranks correctly.

Pairs are never enumerated. Rows are counted per score, and each up row is concordant with every
down row that has a lower score. Tied pairs count as half.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.session import materialize
from wickcast.settings import SEED, SEGMENT_ROWS

_NUM_BINS = 2**14
# Number of score ranges per large group, and approximate number of rows sampled per boundary.
_NUM_RANGES = 2**10
_ROWS_PER_BOUNDARY = 50


def compute_rank_auc(
    df: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str] = (),
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact ``roc_auc`` per group from ``score``, ``ups`` and ``downs`` columns.

    The rows are shuffled once. Large groups are range-partitioned by score; pairs are counted
    within each range, then across ranges from their totals. A frequent score gets its own range,
    which needs no sorting and is salted across tasks. The columns in ``sum_columns`` are also
    summed per group. The AUC is NULL if a class is absent.

    Range boundaries affect only partitioning. They come from earlier passes over ``proxy_df``, a
    cheaper table with similar keys and scores, or else over ``df``, which should then be
    materialized.
    """
    boundaries_df = _compute_range_boundaries(
        df if proxy_df is None else proxy_df, keys
    )
    if boundaries_df is None:
        return _with_roc_auc(_aggregate_by_score_rank(df, keys, sum_columns))
    partials_df = _aggregate_by_score_rank(
        _assign_score_ranges(df, boundaries_df, keys),
        [*keys, "score_range", "salt"],
        sum_columns,
    )
    ranges_df = partials_df.groupBy(*keys, "score_range").agg(
        *(F.sum(name).alias(name) for name in ("ups", "downs", *sum_columns)),
        F.expr(
            "if(score_range % 2 = 0, sum(wins), double(sum(ups)) * sum(downs) / 2) AS wins"
        ),
    )
    return _with_roc_auc(
        _sum_concordant_pairs(ranges_df, keys, "score_range", sum_columns)
    )


def _compute_range_boundaries(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return sorted boundaries (``cuts``) for groups too large for one task, or None if all fit.

    Each such group holds a minimum fraction of all rows, so there are fewer than ``_NUM_RANGES``
    to broadcast.
    """
    sizes_df = df.groupBy(*keys).count()
    total_rows, max_group_rows = sizes_df.selectExpr(
        "ifnull(sum(count), 0)", "ifnull(max(count), 0)"
    ).first()
    row_limit = max(SEGMENT_ROWS.of(df.sparkSession), total_rows // _NUM_RANGES)
    if max_group_rows <= row_limit:
        return None
    fractions = (
        f"transform(sequence(1, {_NUM_RANGES - 1}), cut -> cut / {_NUM_RANGES}D)"
    )
    boundaries_df = (
        df.join(
            F.broadcast(materialize(sizes_df.filter(f"count > {row_limit}"))),
            list(keys),
        )
        .filter(
            f"rand({SEED}) * count < {_NUM_RANGES * _ROWS_PER_BOUNDARY} AND NOT isnan(score)"
        )
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(score)) AS drawn"))
        .selectExpr(
            *keys,
            f"transform({fractions}, at -> get(drawn, int(at * size(drawn)))) AS cuts",
        )
    )
    return F.broadcast(materialize(boundaries_df))


def _assign_score_ranges(
    df: DataFrame, boundaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``score_range`` by binary search: odd for boundary or missing scores, otherwise even."""
    search_df = df.join(boundaries_df, list(keys), "left").withColumn("below", F.lit(0))
    step = _NUM_RANGES
    while step := step // 2:
        next_index = f"below + if(get(cuts, below + {step - 1}) < score, {step}, 0)"
        search_df = search_df.withColumn("below", F.expr(next_index))
    range_id = "if(score IS NULL OR isnan(score), -1, 2 * below + int(get(cuts, below) <=> score))"
    return search_df.selectExpr(*df.columns, f"{range_id} AS score_range").selectExpr(
        "*", "if(score_range % 2 = 0, 0, spark_partition_id()) AS salt"
    )


def _aggregate_by_score_rank(
    df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Count concordant pairs per group; per-score counts and their running sum share a shuffle."""
    counts_df = (
        df.repartition(*keys)
        .groupBy(*keys, "score")
        .agg(*(F.sum(name).alias(name) for name in ("ups", "downs", *sum_columns)))
        .selectExpr("*", "double(ups) * downs / 2 AS wins")
    )
    return _sum_concordant_pairs(counts_df, keys, "score", sum_columns)


def _sum_concordant_pairs(
    counts_df: DataFrame, keys: Sequence[str], order_by: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Aggregate each group, adding the concordant pairs each row forms with lower-ranked rows."""
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return (
        counts_df.selectExpr(
            "*", f"sum(downs) OVER ({window_spec}) - downs AS downs_below"
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("ups", "downs", *sum_columns)),
            F.expr("sum(wins + double(ups) * downs_below) AS wins"),
        )
    )


def _with_roc_auc(groups_df: DataFrame) -> DataFrame:
    return groups_df.selectExpr(
        "*", "try_divide(wins, double(ups) * downs) AS roc_auc"
    ).drop("wins")


def exact_auc(
    df: DataFrame, keys: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute ``ups``, ``downs`` and the exact ``roc_auc`` per group. Scores must be finite."""
    class_indicators = f"int({label_col} = 1) AS ups", f"int({label_col} = 0) AS downs"
    return compute_rank_auc(
        df.selectExpr(*keys, f"{score_col} AS score", *class_indicators), keys
    )


def binned_auc(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    probability_col: str,
    tolerance: float,
) -> DataFrame:
    """Approximate ``exact_auc`` within ``tolerance`` using a fixed-size probability histogram.

    Pairs in the same bin count as ties, so they bound the error. Groups whose probabilities are
    too concentrated to meet the tolerance fall back to the exact computation.
    """
    bins_df = df.groupBy(
        *keys, F.expr(f"floor({probability_col} * {_NUM_BINS}) AS bin")
    ).agg(
        F.expr(f"count_if({label_col} = 1) AS ups"),
        F.expr(f"count_if({label_col} = 0) AS downs"),
        F.expr(f"min({probability_col}) < max({probability_col}) AS is_mixed"),
    )
    bins_df = bins_df.selectExpr("*", "double(ups) * downs / 2 AS wins")
    bins_df = bins_df.selectExpr("*", "if(is_mixed, wins, 0D) AS doubt")
    estimates_df = materialize(
        _with_roc_auc(_sum_concordant_pairs(bins_df, keys, "bin", ["doubt"]))
    )
    within_tolerance = f"doubt <= {tolerance}D * ups * downs"
    accepted_df = estimates_df.filter(within_tolerance).drop("doubt")
    rejected_df = estimates_df.filter(f"NOT {within_tolerance}")
    if rejected_df.isEmpty():
        return accepted_df
    fallback_df = df.join(rejected_df, list(keys), "left_semi")
    return accepted_df.unionByName(
        exact_auc(fallback_df, keys, label_col, probability_col)
    )
