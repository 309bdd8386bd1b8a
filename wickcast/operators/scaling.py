"""Standardisation and class weights, always taken from the training side of a fold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.schema import FEATURES, KEY_COLUMNS, LABEL
from wickcast.session import broadcast_if_small, materialize


def feature_name_expr(number: str) -> str:
    """The name of the feature at a place, counted from 0."""
    return f"array({', '.join(map(repr, FEATURES))})[{number}]"


# Per-feature statistics run on (feature_no, value) rows: one small aggregate in generated code
# in place of hundreds of columns.
EXPLODE_FEATURES = f"posexplode(array({', '.join(FEATURES)})) AS (feature_no, value)"
FEATURE_NAME = f"{feature_name_expr('feature_no')} AS feature"


def class_weights(training: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and label, two weights that give both classes the same total.

    ``balanced_weight`` keeps the group's total weight; ``boosting_weight`` leaves down at 1.
    """
    group = f"OVER (PARTITION BY {', '.join(keys)})"
    downs = f"sum(if({LABEL} = 0, samples, 0)) {group}"
    return (
        training.groupBy(*keys, LABEL)
        .agg(F.count("*").alias("samples"))
        .selectExpr(
            "*",
            f"sum(samples) {group} / (2 * samples) AS balanced_weight",
            f"{downs} / samples AS boosting_weight",
        )
    )


def feature_moments(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and ``feature_no``, a summary of the values that can be merged with others."""
    return (
        samples.selectExpr(*keys, EXPLODE_FEATURES)
        .groupBy(*keys, "feature_no")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
        )
    )


def build_time_ranges(ends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cut each group's time after every one of its few ``end_ts``."""
    previous = f"lag(end_ts) OVER (PARTITION BY {', '.join(keys)} ORDER BY end_ts)"
    return ends.selectExpr(*keys, f"{previous} AS previous_end", "end_ts")


def compute_range_moments(
    samples: DataFrame, stretches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The ``feature_moments`` of each stretch, with the stretch's end as their ``ts``.

    Expanding folds share most of their samples. If no fold's limit falls inside a stretch, these
    summaries can be given to the folds in place of the samples, which are then summed only once.
    """
    inside = "(previous_end IS NULL OR ts > previous_end) AND ts <= end_ts"
    placed = samples.join(stretches, list(keys)).filter(inside)
    return feature_moments(placed, [*keys, "end_ts"]).withColumnRenamed("end_ts", "ts")


def feature_scales(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group and ``feature_no``: the training mean and scale, and the test side's drift.

    ``moments`` are the ``feature_moments`` of a group's few parts, each with its side in
    ``is_test``. The scale is the population deviation, or 1 for a constant feature.
    ``test_mean_z`` is the mean of the standardised test values.
    """

    def mean_of(value: str, side: str, over: str = "") -> str:
        weight = f"if({side}, size, NULL)"
        return f"sum({weight} * ({value})) {over} / sum({weight}) {over}"

    group = [*keys, "feature_no"]
    trained = "NOT is_test"
    centre = mean_of("mean", trained, f"OVER (PARTITION BY {', '.join(group)})")
    variance = mean_of("variance + pow(mean - centre, 2)", trained)
    lowest = f"min(if({trained}, lowest, NULL))"
    is_constant = f"{lowest} = max(if({trained}, highest, NULL))"
    return (
        moments.selectExpr("*", f"{centre} AS centre")
        .groupBy(*group)
        .agg(
            F.expr(f"if({is_constant}, {lowest}, min(centre)) AS train_mean"),
            F.expr(f"if({is_constant}, 1D, sqrt({variance})) AS train_scale"),
            F.expr(f"{mean_of('mean', 'is_test')} AS test_mean"),
        )
        .selectExpr(
            "*", "try_divide(test_mean - train_mean, train_scale) AS test_mean_z"
        )
        .drop("test_mean")
    )


def standardize(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One fold per group as model-ready rows: ``side``, label, ``weight`` and ``z_`` features."""
    scales = (
        feature_scales(feature_moments(sides, [*keys, "is_test"]), keys)
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(feature_no, train_mean, train_scale))) AS s"
            )
        )
        .selectExpr(*keys, "s.train_mean AS means", "s.train_scale AS scales")
    )
    weights = (
        class_weights(sides.filter("NOT is_test"), keys)
        .groupBy(*keys)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(({LABEL}, balanced_weight))) AS weights"
            )
        )
    )
    statistics = materialize(scales.join(weights, list(keys)))
    lookup = broadcast_if_small(statistics, row_weight=len(FEATURES))
    return sides.join(lookup, list(keys)).selectExpr(
        *KEY_COLUMNS,
        "if(is_test, 'test', 'train') AS side",
        LABEL,
        f"if(is_test, NULL, weights[{LABEL}]) AS weight",
        *(
            f"try_divide({x} - means[{i}], scales[{i}]) AS z_{x}"
            for i, x in enumerate(FEATURES)
        ),
    )
