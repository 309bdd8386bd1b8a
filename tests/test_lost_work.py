"""Test fault tolerance under task failures and executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from pyspark import TaskContext

from tests.builders import make_synthetic_samples
from tests.comparing import assert_same_rows
from wickcast.models.fitting import fit_on_all
from wickcast.models.scoring import with_prob_up
from wickcast.models.specs import BoostingSpec, Logistic
from wickcast.queries import features, samples, scores
from wickcast.schema import FEATURES
from wickcast.session import materialize
from wickcast.settings import SEGMENT_ROWS
from wickcast.sources.keyed_table import KeyedTable


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query", [features.rolling_stats, samples.pooled_folds, scores.fold_roc_auc]
)
def test_result_is_recomputed_exactly_after_executor_loss(
    spark, small_data_dir, set_limit, query
):
    set_limit(SEGMENT_ROWS, 70)
    result_df = query(spark, small_data_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected, tolerance=0)


def test_fit_recovers_from_executor_loss_before_every_pass(spark, monkeypatch):
    training = make_synthetic_samples(5_000)
    train_df = materialize(spark.createDataFrame(training))
    x = np.array(training.select(FEATURES))
    specs = (Logistic(),)
    expected_models = fit_on_all(train_df, specs)
    original_to_arrow = type(train_df).toArrow
    passes = []

    def to_arrow_after_executor_loss(sums_df):
        simulate_executor_loss(spark)
        passes.append(sums_df)
        return original_to_arrow(sums_df)

    monkeypatch.setattr(type(train_df), "toArrow", to_arrow_after_executor_loss)
    for spec in specs:
        actual = fit_on_all(train_df, [spec])[spec.name].prob_up(x)
        np.testing.assert_allclose(
            actual, expected_models[spec.name].prob_up(x), atol=1e-7
        )
    assert len(passes) > 5


def test_boosting_recovers_from_eviction_of_cached_samples_and_margins(spark):
    train_df = materialize(spark.createDataFrame(make_synthetic_samples(500)))
    spec = BoostingSpec(trees=12)
    expected_model = fit_on_all(train_df, [spec])[spec.name]
    block_manager_master = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit_on_all, train_df, [spec])
        while wait([future], timeout=0.5).not_done:
            for rdd_id in spark._jsc.getPersistentRDDs():
                block_manager_master.removeRdd(rdd_id, True)
    assert_same_rows(
        with_prob_up(train_df, future.result()[spec.name]),
        with_prob_up(train_df, expected_model),
    )


def test_upsert_writes_each_row_exactly_once_with_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    class FlakyKeyedTable(KeyedTable):
        def _merge(self, *args):
            merged_df = super()._merge(*args)
            return merged_df.mapInArrow(fail_first_attempt, merged_df.schema)

    rows = make_synthetic_samples(300)
    store = FlakyKeyedTable(spark, str(tmp_path))
    for batch in (rows.slice(0, 200), rows.slice(100)):
        store.upsert(spark.createDataFrame(batch))
    assert_same_rows(store.read(), rows, tolerance=0)
