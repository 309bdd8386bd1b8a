"""Feature profiling: distributions, pairwise correlations and univariate ROC AUC."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.operators.auc import exact_auc
from wickcast.operators.cleaning import IS_COMPLETE
from wickcast.operators.scaling import EXPLODE_FEATURES, FEATURE_NAME, feature_name_expr
from wickcast.schema import FEATURES, LABEL
from wickcast.session import broadcast_if_small, materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Number of rows a task buffers before emitting their cross-product summary.
_ROWS_PER_SUMMARY = 100_000


def feature_quantiles(df: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate ``QUANTILES`` per interval and feature.

    The quantile sketch always retains the minimum and maximum, so quantiles 0 and 1 are exact.
    """
    quantiles = {"min_value": 0.0, "max_value": 1.0, **QUANTILES}
    quantiles_expr = (
        f"array({', '.join(f'{quantile}D' for quantile in quantiles.values())})"
    )
    profile_exprs = ", ".join(
        f"struct(count({feature}) AS value_count,"
        f" percentile_approx(double({feature}), {quantiles_expr}, {_RANK_ACCURACY}) AS found)"
        for feature in FEATURES
    )
    return (
        df.groupBy("interval_name")
        .agg(F.expr(f"array({profile_exprs}) AS profiles"))
        .selectExpr("interval_name", "posexplode(profiles) AS (feature_no, profile)")
        .selectExpr(
            "interval_name",
            FEATURE_NAME,
            "profile.value_count",
            *(
                f"profile.found[{index}] AS {name}"
                for index, name in enumerate(quantiles)
            ),
        )
    )


def compute_feature_auc(samples: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per interval and feature, using the feature value as the score."""
    feature_values = materialize(samples).selectExpr(
        "interval_name", LABEL, EXPLODE_FEATURES
    )
    auc_df = exact_auc(feature_values, ["interval_name", "feature_no"], LABEL, "value")
    return auc_df.selectExpr("interval_name", FEATURE_NAME, "ups", "downs", "roc_auc")


def feature_correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every feature pair per interval, over complete rows.

    Each task reduces its rows to means and a cross-product matrix. Spark then adds the co-moments
    within these summaries to those between their means. Values are centred, so large prices lose
    no precision and a constant feature has a variance of exactly zero.
    """
    num_features = len(FEATURES)
    summaries = materialize(
        df.where(IS_COMPLETE)
        .select("interval_name", *FEATURES)
        .mapInPandas(
            _summarize_batches,
            "interval_name string, size bigint, means array<double>, products array<double>",
        )
    )
    reference_means = summaries.groupBy("interval_name").agg(
        F.min("means").alias("origin")
    )
    feature_pairs = (
        summaries.join(
            broadcast_if_small(reference_means, row_weight=num_features),
            "interval_name",
        )
        .selectExpr("*", f"explode(sequence(0, {num_features - 2})) AS a")
        .selectExpr("*", f"explode(sequence(a + 1, {num_features - 1})) AS b")
        .selectExpr(
            "interval_name",
            "a",
            "b",
            "size",
            *(f"means[{x}] - origin[{x}] AS shift_{x}" for x in "ab"),
            *(
                f"products[{x} * {num_features} + {y}] AS within_{x}{y}"
                for x, y in ("aa", "ab", "bb")
            ),
        )
    )

    def build_comoment_expr(x: str, y: str) -> str:
        mean_correction = f"sum(size * shift_{x}) * sum(size * shift_{y}) / sum(size)"
        return (
            f"(sum(within_{x}{y} + size * shift_{x} * shift_{y}) - {mean_correction})"
        )

    denominator = (
        f"sqrt({build_comoment_expr('a', 'a')}) * sqrt({build_comoment_expr('b', 'b')})"
    )
    return (
        feature_pairs.groupBy("interval_name", "a", "b")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr(f"try_divide({build_comoment_expr('a', 'b')}, {denominator}) AS r"),
        )
        .selectExpr(
            "interval_name",
            f"{feature_name_expr('a')} AS feature_a",
            f"{feature_name_expr('b')} AS feature_b",
            "row_count",
            "if(abs(r) > 1, sign(r), r) AS correlation",
        )
    )


def _summarize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_SUMMARY:
            yield _summarize(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _summarize(pd.concat(buffer))


def _summarize(pdf: pd.DataFrame) -> pd.DataFrame:
    summaries = []
    for interval, group in pdf.groupby("interval_name"):
        values = group[list(FEATURES)].to_numpy(np.float64)
        shifted = values - values[0]
        shifted_mean = shifted.mean(axis=0)
        shifted -= shifted_mean
        summaries.append(
            (
                interval,
                len(values),
                values[0] + shifted_mean,
                (shifted.T @ shifted).ravel(),
            )
        )
    return pd.DataFrame(
        summaries, columns=["interval_name", "size", "means", "products"]
    )
