"""Test the partition size of the pooled samples during a logistic regression fit."""

from pyspark import SparkContext
from pyspark.sql import functions as F

from wickcast.models import fitting
from wickcast.models.specs import Logistic
from wickcast.schema import FEATURES, LABEL


def test_partition_size_is_bounded_with_low_parallelism(spark, monkeypatch):
    def spy_sum_terms(matrices, fits):
        sizes_df = matrices.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("matrix"))
        )
        partition_bytes.extend(size for _, size in sizes_df.collect())
        return original_sum_terms(matrices, fits)

    partition_bytes = []
    original_sum_terms = fitting._sum_terms
    monkeypatch.setattr(fitting, "_sum_terms", spy_sum_terms)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    key_exprs = ("'AAA' AS symbol", "'15m' AS interval_name", "id AS ts")
    feature_exprs = (f"0D AS {name}" for name in FEATURES)
    # With a single class, the fit stops after its first pass.
    samples_df = spark.range(120_000).selectExpr(
        *key_exprs, f"1 AS {LABEL}", *feature_exprs
    )
    fitting.fit_on_all(samples_df, [Logistic()])
    assert sum(partition_bytes) == 120_000 * 8 * (3 + len(FEATURES))
    assert max(partition_bytes) < 20e6
