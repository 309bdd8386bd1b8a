"""Distributed training of classifiers on pooled samples.

Each forest and boosted model is a separate MLlib job, and the jobs run concurrently. Logistic
regressions for all folds and penalties share passes over the data, since walk-forward folds train
on expanding windows of the same samples.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickcast.models import blocks
from wickcast.models.ensembles import Ensemble, fit_ensemble
from wickcast.models.fitted import Model
from wickcast.models.passes import SummaryStatsFit, FitState, is_running
from wickcast.models.specs import BoostingSpec, ForestSpec, Logistic, ModelSpec
from wickcast.schema import KEY_COLUMNS
from wickcast.session import run_concurrently

# Minimum and maximum rows per task. The minimum amortizes task overhead, and the maximum caps
# the data held by each Python worker at 20 MB.
_TASK_ROWS = (8_000, 50_000)


class TrainingSplit(NamedTuple):
    """A training set of the samples with ``ts <= train_to``. Fold 0 denotes the full dataset."""

    fold: int = 0
    train_to: int = 2**63 - 1


ALL_SAMPLES = TrainingSplit()
Classifier = Model | Ensemble
FittedModels = dict[tuple[TrainingSplit, str], Classifier]


def fit_on_all(samples: DataFrame, specs: Sequence[ModelSpec]) -> dict[str, Classifier]:
    """Fit each classifier on all pooled samples and return the models keyed by name."""
    models = fit_models(samples, [ALL_SAMPLES], specs)
    return {spec.name: models[ALL_SAMPLES, spec.name] for spec in specs}


def fit_models(
    samples: DataFrame, cuts: Sequence[TrainingSplit], specs: Sequence[ModelSpec]
) -> FittedModels:
    """Fit every classifier on each training split in ``cuts``, using only that split's samples.

    ``samples`` is read several times and should be materialized.
    """

    def fit_trees(
        split: TrainingSplit, spec: ForestSpec | BoostingSpec
    ) -> FittedModels:
        return {
            (split, spec.name): fit_ensemble(
                samples.filter(f"ts <= {split.train_to}"), spec
            )
        }

    # Submit the longest-running jobs first.
    tree_specs = [
        spec
        for spec_type in (BoostingSpec, ForestSpec)
        for spec in specs
        if isinstance(spec, spec_type)
    ]
    jobs = [partial(fit_trees, split, spec) for spec in tree_specs for split in cuts]
    linear_specs = [spec for spec in specs if isinstance(spec, Logistic)]
    if linear_specs and cuts:
        jobs.append(partial(_fit_linear, samples, cuts, linear_specs))
    results = run_concurrently(samples.sparkSession, jobs)
    return {key: model for result in results for key, model in result.items()}


def _fit_linear(
    samples: DataFrame, cuts: Sequence[TrainingSplit], specs: Sequence[Logistic]
) -> FittedModels:
    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Serialize each batch as one matrix, so cached samples need no per-value conversion."""
        for batch in batches:
            yield pa.record_batch(
                {"matrix": [blocks.to_matrix(batch["packed"]).tobytes()]}
            )

    n_rows = samples.count()
    n_cores = samples.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(min(n_rows / _TASK_ROWS[0], n_cores), n_rows / _TASK_ROWS[1])
    )
    packed = samples.repartition(n_partitions, *KEY_COLUMNS).selectExpr(
        blocks.PACKED_SAMPLE
    )
    cached = packed.mapInArrow(serialize_batches, "matrix binary").persist()
    fits = {
        (split, spec.name): SummaryStatsFit(spec) for split in cuts for spec in specs
    }
    try:
        while active_keys := [key for key, fit in fits.items() if is_running(fit)]:
            totals = _sum_terms(
                cached,
                [(split.train_to, fits[split, name]) for split, name in active_keys],
            )
            for key, total in zip(active_keys, totals, strict=True):
                fits[key] = fits[key].advance(total)
        return fits
    finally:
        cached.unpersist()


def _sum_terms(
    matrices: DataFrame, fits: list[tuple[int, FitState]]
) -> list[np.ndarray]:
    """Sum each fit's terms over the samples up to its cutoff timestamp, in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.frombuffer(matrix.as_buffer())
            for batch in batches
            for matrix in batch[0]
        )
        sums = blocks.sum_by_key(
            {
                fit_idx: fit.terms(block.until(ts), {})
                for fit_idx, (ts, fit) in enumerate(fits)
            }
            for block in (
                blocks.Block.of(m.reshape(-1, blocks.PACKED_WIDTH)) for m in arrays
            )
        )
        for fit_idx, terms in sums.items():
            yield pa.record_batch({"place": [fit_idx], "terms": [terms]})

    totals = (
        matrices.mapInArrow(sum_partition, "place bigint, terms array<double>")
        .select("place", F.posexplode("terms").alias("term_no", "term"))
        .groupBy("place", "term_no")
        .agg(F.sum("term").alias("total"))
        .toArrow()
        .sort_by([("place", "ascending"), ("term_no", "ascending")])
    )
    return np.split(
        totals["total"].to_numpy(), np.flatnonzero(np.diff(totals["place"])) + 1
    )
