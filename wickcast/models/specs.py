"""Hyperparameters for the three classifiers and settings for the experiment that compares them."""

from dataclasses import dataclass

from wickcast.schema import FEATURES
from wickcast.settings import NUM_FOLDS, HORIZON, INTERVAL, SEED, THRESHOLD


@dataclass(frozen=True)
class Logistic:
    """Hyperparameters for a class-balanced logistic regression on standardised features.

    Training minimises the weighted log loss plus ``penalty / 2`` times the squared coefficients.
    """

    name: str = "Logistic Regression"
    penalty: float = 1.0
    max_iterations: int = 1000


@dataclass(frozen=True)
class ForestSpec:
    """Hyperparameters for a class-balanced random forest trained on bootstrap samples."""

    name: str = "Random Forest"
    trees: int = 300
    depth: int = 5
    min_leaf: int = 30
    split_features: int = 6
    bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class BoostingSpec:
    """Hyperparameters for gradient-boosted trees, trained sequentially with logistic loss.

    Up samples are weighted by the ratio of down to up samples. The leaf penalties ``l1`` and ``l2``
    apply only to per-series models; the pooled MLlib model has no leaf regularisation.
    """

    name: str = "Gradient Boosted Trees"
    trees: int = 500
    depth: int = 3
    learning_rate: float = 0.04
    row_share: float = 0.85
    feature_share: float = 0.85
    min_child_weight: float = 3.0
    l1: float = 0.01
    l2: float = 1.0
    bins: int = 256
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.l2 <= 0:
            raise ValueError("boosting needs a positive l2")

    @property
    def split_features(self) -> int:
        return max(1, int(self.feature_share * len(FEATURES)))


ModelSpec = Logistic | ForestSpec | BoostingSpec
CLASSIFIERS: tuple[ModelSpec, ...] = (Logistic(), ForestSpec(), BoostingSpec())


@dataclass(frozen=True)
class Experiment:
    """Forecast target and model evaluation settings. If ``symbol`` is None, all symbols are pooled.

    The gap between a fold's training and test sets equals the horizon.
    """

    interval: str = INTERVAL
    symbol: str | None = None
    horizon: int = HORIZON
    threshold: float = THRESHOLD
    folds: int = NUM_FOLDS
    classifiers: tuple[ModelSpec, ...] = CLASSIFIERS
