"""Logistic regression using Newton's method, with one pass over the samples per iteration.

The features are so collinear that quasi-Newton solvers need hundreds of passes. With 45 features
the full Hessian is small, and Newton's method converges to the exact optimum in about eight.
"""

import numpy as np

from wickcast.models.blocks import Block
from wickcast.models.fitted import LinearModel, sigmoid
from wickcast.models.specs import Logistic

# Convergence tolerance on the relative decrease in the objective that another step could achieve.
_TOLERANCE = 1e-10


class NewtonFit:
    """Solver state for an in-progress logistic regression; see ``passes`` for the protocol."""

    def __init__(
        self,
        spec: Logistic,
        class_weights: np.ndarray,
        means: np.ndarray,
        scales: np.ndarray,
    ) -> None:
        self.class_weights = class_weights
        self.means = means
        self.scales = scales
        self.penalty = np.append(np.full(len(means), float(spec.penalty)), 0.0)
        self.steps_left = spec.max_iterations
        self.point = self.best_point = np.zeros(len(means) + 1)
        self.best_objective = np.inf

    def terms(self, block: Block, cache: dict) -> np.ndarray:
        """Return the block's contribution to the loss, gradient and Hessian as a flat array."""
        z = np.column_stack(
            [(block.x - self.means) / self.scales, np.ones(len(block.x))]
        )
        weight = self.class_weights[block.label]
        margin = z @ self.point
        p = sigmoid(margin)
        loss = weight @ (np.logaddexp(0, margin) - block.label * margin)
        gradient = (weight * (p - block.label)) @ z
        hessian = (z.T * (weight * p * (1 - p))) @ z
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def advance(self, total: np.ndarray) -> "NewtonFit | LinearModel":
        self.steps_left -= 1
        if self._step(total) or self.steps_left <= 0:
            return LinearModel(
                self.means, self.scales, self.point[:-1], float(self.point[-1])
            )
        return self

    def _step(self, total: np.ndarray) -> bool:
        """Take one step using ``total``, evaluated at the current point. Return True if converged."""
        n_params = len(self.point)
        objective = total[0] + self.penalty @ self.point**2 / 2
        if objective > self.best_objective * (1 + _TOLERANCE):
            # The last step overshot, so backtrack by halving it.
            self.point = (self.point + self.best_point) / 2
            return False
        gradient = total[1 : n_params + 1] + self.penalty * self.point
        hessian = total[n_params + 1 :].reshape(n_params, n_params) + np.diag(
            self.penalty
        )
        step = np.linalg.lstsq(hessian, gradient)[0]
        self.best_point, self.best_objective = self.point, objective
        self.point = self.point - step
        return bool(gradient @ step <= _TOLERANCE * objective)
