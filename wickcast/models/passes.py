"""Model fitting as a sequence of aggregation passes over the samples.

In each pass, ``terms`` computes partial sums for a block of samples, and ``advance`` takes their
total over all blocks and returns the next fit state or the final model. The model is therefore
independent of how samples are partitioned across blocks and tasks. ``cache`` is a per-block
dictionary in which a fit can store intermediate results to avoid recomputing them.
"""

from typing import NamedTuple

import numpy as np

from wickcast.models.blocks import Block
from wickcast.models.fitted import Model, single_class_model
from wickcast.models.newton import NewtonFit
from wickcast.models.specs import Logistic, ModelSpec
from wickcast.models.trees import TreeFit


class SummaryStatsFit(NamedTuple):
    """Initial state of every fit: computes class counts, plus feature scales for linear models.

    Variance uses a two-pass algorithm, so a constant feature has exactly zero variance.
    """

    spec: ModelSpec
    means: np.ndarray | None = None
    draws: dict | None = None

    def terms(self, block: Block, cache: dict) -> np.ndarray:
        deviations = block.x if self.means is None else block.x - self.means
        counts = np.bincount(block.label, minlength=2)
        return np.concatenate(
            [counts, deviations.sum(axis=0), (deviations**2).sum(axis=0)]
        )

    def advance(self, total: np.ndarray) -> "Fit":
        counts = total[:2]
        if not counts.all():
            return single_class_model(int(counts.argmax()))
        if not isinstance(self.spec, Logistic):
            return TreeFit(self.spec, counts, self.draws)
        first_moments, second_moments = total[2:].reshape(2, -1) / counts.sum()
        if self.means is None:
            return SummaryStatsFit(self.spec, first_moments)
        variances = second_moments - first_moments**2
        scales = np.sqrt(np.where(variances > 0, variances, 1))
        return NewtonFit(
            self.spec, counts.sum() / (2 * counts), self.means + first_moments, scales
        )


FitState = SummaryStatsFit | NewtonFit | TreeFit | Model


def is_running(fit: FitState) -> bool:
    return hasattr(fit, "advance")


def fit_block(block: Block, spec: ModelSpec, draws: dict | None = None) -> Model:
    """Fit a model on one in-memory block. Fits in the same task may share a ``draws`` dictionary."""
    stats_fit = SummaryStatsFit(spec, draws=draws)
    cache = {}
    fit = stats_fit.advance(stats_fit.terms(block, cache))
    if isinstance(fit, TreeFit):
        fit.read_quantiles(block)
    while is_running(fit):
        fit = fit.advance(fit.terms(block, cache))
    return fit
