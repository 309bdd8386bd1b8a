"""Tests for reusing intermediate results across levels during tree training."""

from copy import deepcopy
from itertools import count

import numpy as np
import pytest

from tests.builders import make_synthetic_samples
from wickcast.models import blocks, trees
from wickcast.models.fitted import sigmoid
from wickcast.models.passes import SummaryStatsFit, fit_block, is_running
from wickcast.models.specs import BoostingSpec, ForestSpec
from wickcast.schema import FEATURES, LABEL


@pytest.fixture(scope="module")
def block():
    samples = make_synthetic_samples(600)
    sampling_hashes = np.random.default_rng(0).integers(
        0, blocks.SAMPLING_HASH_RANGE, len(samples)
    )
    columns = [
        samples["ts"],
        samples[LABEL],
        sampling_hashes,
        *samples.select(FEATURES),
    ]
    return blocks.Block.of(np.column_stack(columns))


def test_gradients_are_computed_once_per_tree(block, monkeypatch):
    calls = []
    monkeypatch.setattr(
        trees, "sigmoid", lambda margin: calls.append(1) or sigmoid(margin)
    )
    fit_block(block, BoostingSpec(trees=7))
    assert len(calls) == 7


@pytest.mark.parametrize(
    "spec", [ForestSpec(trees=8), BoostingSpec(trees=12)], ids=lambda s: s.name
)
@pytest.mark.parametrize("stored_every", [2, 7])
def test_stale_cache_produces_identical_trees(block, spec, stored_every):
    fit = SummaryStatsFit(spec)
    saved_cache = {}
    pass_counter = count(1)
    while is_running(fit):
        cache = (
            deepcopy(saved_cache) if next(pass_counter) % stored_every else saved_cache
        )
        fit = fit.advance(fit.terms(block, cache))
    np.testing.assert_equal(fit._asdict(), fit_block(block, spec)._asdict())


def test_batched_forest_on_short_series_uses_few_passes_and_matches_sequential_fit(
    block, monkeypatch
):
    passes = []
    original_terms = trees.TreeFit.terms
    spec = ForestSpec(trees=50)
    monkeypatch.setattr(
        trees.TreeFit, "terms", lambda *args: passes.append(1) or original_terms(*args)
    )
    batched_fit = fit_block(block, spec)
    assert len(passes) == 3 * spec.depth
    monkeypatch.setattr(trees, "_MOST_ABREAST", 1)
    np.testing.assert_equal(batched_fit._asdict(), fit_block(block, spec)._asdict())


def test_boosting_bin_pruning_preserves_best_split(block, monkeypatch):
    spec = BoostingSpec(trees=60)
    original_run_gains = trees.TreeFit._run_gains
    pruned_fit = fit_block(block, spec)
    monkeypatch.setattr(
        trees.TreeFit,
        "_run_gains",
        lambda *args: (original_run_gains(*args)[0], np.inf),
    )
    np.testing.assert_equal(pruned_fit._asdict(), fit_block(block, spec)._asdict())


@pytest.mark.parametrize(
    "spec", [ForestSpec(trees=8), BoostingSpec(trees=12)], ids=lambda s: s.name
)
def test_random_draws_are_reused_across_series(block, spec, monkeypatch):
    expected, draw_cache = fit_block(block, spec), {}
    fit_block(block.rows(0, 200), spec, draw_cache)
    monkeypatch.delattr(np.random, "default_rng")
    np.testing.assert_equal(
        fit_block(block, spec, draw_cache)._asdict(), expected._asdict()
    )
