"""Histogram-based tree training per series, where one MLlib job per series would be far too slow.

Trees grow one level per pass: sequentially for boosting, in batches for a random forest.
Thresholds are exact quantiles of all samples, row sampling is determined by each sample's key, and
all sums are exact. A series therefore gets the same trees regardless of how it is partitioned.
"""

import math
from collections.abc import Callable

import numpy as np

from wickcast.models.blocks import SAMPLING_HASH_RANGE, Block
from wickcast.models.fitted import TreeModel, sigmoid
from wickcast.models.specs import BoostingSpec, ForestSpec
from wickcast.schema import FEATURES

# Values are rounded to multiples of this step so that sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-20
# The quantile search resolves this many of a double's 64 bits per pass.
_BITS = 2
# Probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Maximum (sample, feature) cells aggregated at once, small enough to fit in the CPU cache.
_MAX_CELLS_PER_CHUNK = 2**15
# Maximum number of random forest trees trained in one batch.
_MOST_ABREAST = 20
# Adjacent bins form a *run*, which is searched only if it may contain the best split.
_RUN_BINS = 16


class TreeFit:
    """Training state for a random forest or gradient-boosted trees; see ``passes``.

    A leaf value is the ratio of two sums: weighted labels over weights in a forest (equivalent to
    splitting on Gini impurity), and gradients over Hessians in boosting. Both are accumulated at
    once as the real and imaginary parts of a complex number. Fits can share a ``draws`` dict to
    cache their random draws, which do not depend on the samples.
    """

    def __init__(
        self,
        spec: ForestSpec | BoostingSpec,
        class_counts: np.ndarray,
        draws: dict | None = None,
    ) -> None:
        self.spec = spec
        self.draws = draws
        is_boosted = isinstance(spec, BoostingSpec)
        if is_boosted:
            self.weights = class_counts[0] / class_counts
            self.chances = [1 - spec.row_share]
            self.least = spec.min_child_weight
            self.l1 = spec.l1
            self.l2 = spec.l2
            self.abreast = 1
        else:
            self.weights = class_counts.sum() / (2 * class_counts)
            self.chances = _POISSON_CDF
            self.least = spec.min_leaf
            self.l1 = 0.0
            self.l2 = np.finfo(float).tiny
            self.abreast = int(
                np.clip(_MAX_CELLS_PER_CHUNK // class_counts.sum(), 1, _MOST_ABREAST)
            )
        self.model = TreeModel.unsplit(spec.trees, spec.depth)._replace(
            is_boosted=is_boosted
        )
        self.last_left = np.full(self.model.thresholds.shape, spec.bins - 1, np.int32)
        self.ranks = (class_counts.sum() - 1) * np.arange(1, spec.bins) // spec.bins
        self.quantiles = np.zeros((len(FEATURES), spec.bins - 1), np.uint64)
        self.open_bits, self.tree, self.level = 64, 0, 0
        self.offered = self._offered()
        # Multiplying by these 0/1 matrices gives a run's total and its cumulative sums.
        self.run = math.gcd(spec.bins, _RUN_BINS)
        self.summing, self.running = np.tile(np.eye(2), (self.run, 1)), np.tri(self.run)

    def read_quantiles(self, block: Block) -> None:
        """Compute quantiles directly from a block with all samples, skipping the search passes."""
        bits = (np.sort(block.x.T)[:, self.ranks.astype(np.intp)] + 0.0).view(np.uint64)
        self.quantiles, self.open_bits = (
            np.where(bits >> 63, ~bits, bits | np.uint64(2**63)),
            0,
        )

    def terms(self, block: Block, cache: dict) -> np.ndarray:
        return (
            self._count_below(block, cache)
            if self.open_bits
            else self._histograms(block, cache)
        )

    def advance(self, total: np.ndarray) -> "TreeFit | TreeModel":
        if self.open_bits:
            self.open_bits -= _BITS
            digits = (total <= self.ranks[:, None]).sum(axis=-1, dtype=np.uint64)
            self.quantiles |= digits << self.open_bits
            return self
        self._split(total)
        self.level = (self.level + 1) % self.spec.depth
        self.tree += self.abreast * (self.level == 0)
        if self.tree >= self.spec.trees:
            return self.model
        self.offered = self._offered()
        return self

    def _count_below(self, block: Block, cache: dict) -> np.ndarray:
        """Count the samples below each candidate for the next bits, per feature and quantile."""
        if "sorted" not in cache:
            cache["sorted"] = np.sort(block.x.T)
        digits = np.arange(1, 2**_BITS, dtype=np.uint64) << (self.open_bits - _BITS)
        candidates = _ordinals_to_doubles(self.quantiles[..., None] | digits)
        return np.array(list(map(np.searchsorted, cache["sorted"], candidates)))

    def _histograms(self, block: Block, cache: dict) -> np.ndarray:
        """Build the current level's histograms, indexed by statistic, node, feature and bin.

        The imaginary part of the last statistic is the size (sample count or Hessian sum). Forest
        histograms cover only the candidate features. Results from the previous level are reused
        if ``cache`` has them.
        """
        if "bins" not in cache:
            columns = list(
                map(np.searchsorted, _ordinals_to_doubles(self.quantiles), block.x.T)
            )
            bins = np.column_stack(columns).astype(
                np.min_scalar_type(self.spec.bins - 1)
            )
            cache.update(sorted=None, bins=bins, margin=0.0, trees=0, at=(-1, 0))
        if cache["at"][0] != self.tree:
            cache["values"] = self._values(block, cache)
        parent_sums = (
            cache.get("sums") if cache["at"] == (self.tree, self.level - 1) else None
        )
        nodes = self._nodes(cache, self.tree, self.level)
        if not self.model.is_boosted:
            return self._sum_offered(cache["bins"], nodes, cache["values"])
        cache["sums"] = self._sum_all(
            cache["bins"], nodes, cache["values"][0], parent_sums
        )
        return cache["sums"][None]

    def _values(self, block: Block, cache: dict) -> np.ndarray:
        """Compute each sample's histogram contribution for each tree in the current batch."""
        salts = self._drawn(0, lambda rng: [rng.integers(SAMPLING_HASH_RANGE) | 1])
        hashes = block.draw.astype(np.uint32) * salts.astype(np.uint32)[:, None]
        sample_counts = np.zeros(hashes.shape, np.uint8)
        for probability in self.chances:
            sample_counts += (
                hashes >= math.ceil(probability * SAMPLING_HASH_RANGE)
            ).view(np.uint8)
        weight = sample_counts * self.weights.take(block.label)
        if self.model.is_boosted:
            for tree in range(cache["trees"], self.tree):
                cache["margin"] += self.model.leaves[tree][
                    self._nodes(cache, tree, self.spec.depth)
                ]
            cache["trees"], p = self.tree, sigmoid(cache["margin"])
            pairs = [(weight * (block.label - p), weight * p * (1 - p))]
        else:
            pairs = [(weight * block.label, weight), (0, sample_counts)]
        values = np.empty((len(pairs), *weight.shape), complex)
        for packed, pair in zip(values, pairs):
            packed.real, packed.imag = (
                np.rint(part * (1 / _QUANTIZATION_STEP)) * _QUANTIZATION_STEP
                for part in pair
            )
        return values.reshape(len(pairs), -1)

    def _sum_offered(
        self, bins: np.ndarray, nodes: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        features = self.offered.T.copy()
        sums = np.zeros((len(values), features.size * self.spec.bins), complex)
        feature_offsets = np.arange(len(features))[:, None] * self.spec.bins
        row_offsets = np.tile(
            np.arange(0, bins.size, len(FEATURES)), len(self.offered) >> self.level
        )
        for chunk in _split_into_chunks(
            np.flatnonzero(values[-1].imag > 0), len(features)
        ):
            chunk_nodes = nodes.take(chunk)
            flat_indices = features.take(chunk_nodes, axis=1)
            flat_indices += row_offsets.take(chunk)
            cells = feature_offsets + chunk_nodes * (len(features) * self.spec.bins)
            cells += bins.take(flat_indices)
            for total, value in zip(sums, values):
                np.add.at(
                    total,
                    cells.ravel(),
                    np.concatenate([value.take(chunk)] * len(features)),
                )
        return sums.reshape(len(values), *self.offered.shape, self.spec.bins)

    def _sum_all(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        values: np.ndarray,
        parent_sums: np.ndarray | None,
    ) -> np.ndarray:
        """Sum values per node, feature and bin, using histogram subtraction for larger siblings."""
        sums = np.zeros((2**self.level, len(FEATURES), self.spec.bins), complex)
        cell_offsets = np.arange(0, sums.size, self.spec.bins).reshape(sums.shape[:2])
        needs_scan = np.ones(len(sums), bool)
        if parent_sums is not None:
            sizes = np.bincount(nodes, minlength=len(sums)).reshape(-1, 2)
            needs_scan[np.arange(0, len(sums), 2) + sizes.argmax(axis=1)] = False
        active_rows = np.flatnonzero(needs_scan.take(nodes) & (values != 0))
        for chunk in _split_into_chunks(active_rows, len(FEATURES)):
            cells = cell_offsets.take(nodes.take(chunk), axis=0)
            cells += bins.take(chunk, axis=0)
            np.add.at(
                sums.ravel(), cells.ravel(), values.take(chunk).repeat(len(FEATURES))
            )
        for node in np.flatnonzero(~needs_scan):
            np.subtract(parent_sums[node // 2], sums[node ^ 1], out=sums[node])
        return sums

    def _split(self, histograms: np.ndarray) -> None:
        """Choose the best split for each node at the current level. The last bin means no split."""
        num_nodes = len(self.offered)
        num_stats = len(histograms)
        sums = (histograms.view(float).reshape(-1, 2 * self.run) @ self.summing).view(
            complex
        )
        after = sums.reshape(*histograms.shape[:-1], -1).cumsum(axis=-1)
        node_totals, runs_per_feature, after = (
            after[:, :, 0, -1],
            after.shape[-1],
            after.reshape(num_stats, -1),
        )
        before = after - sums.reshape(num_stats, -1)
        run_offsets = np.arange(0, after.shape[1], after.shape[1] // num_nodes)

        def evaluate_splits(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            totals = node_totals.take(runs // (after.shape[1] // num_nodes), axis=1)
            return self._cuts(histograms.reshape(num_stats, -1), runs, before, totals)

        size_before, size_after = (
            prefix[-1].imag.reshape(num_nodes, -1) for prefix in (before, after)
        )
        is_candidate = (size_after >= self.least) & (
            size_before <= node_totals[-1].imag[:, None] - self.least
        )
        is_candidate &= size_after > size_before
        if self.model.is_boosted:
            feature_mask = np.zeros((num_nodes, len(FEATURES)), bool)
            feature_mask[np.arange(num_nodes)[:, None], self.offered] = True
            is_candidate &= feature_mask.repeat(runs_per_feature, axis=1)
            end_gain, upper_bound = self._run_gains(
                histograms[0], before[0], after[0], node_totals[0]
            )
            lower_bound = evaluate_splits(
                run_offsets + (end_gain * is_candidate).argmax(axis=1)
            )[1].max(axis=0)
            # The tolerance keeps splits whose gains tie after rounding.
            is_candidate &= upper_bound >= lower_bound[:, None] * (1 - 1e-9)

        left_totals = node_totals[0].copy()
        all_nodes = np.arange(num_nodes)
        if len(runs := is_candidate.ravel().nonzero()[0]):
            left, gains = evaluate_splits(runs)
            parent_gain = self._gain(node_totals[0].real, node_totals[0].imag)
            run_gains = np.zeros(is_candidate.shape)
            run_gains.ravel()[runs] = gains.max(axis=0)
            run_gains -= parent_gain[:, None]
            best_runs = run_gains.argmax(axis=1)
            nodes = all_nodes[run_gains[all_nodes, best_runs] > 0]
            columns = runs.searchsorted((run_offsets + best_runs)[nodes])
            bin_offsets = (gains[:, columns] - parent_gain[nodes]).argmax(axis=0)
            left_totals[nodes] = left[bin_offsets, columns]
            feature_indices, split_bins = np.divmod(
                best_runs[nodes] * self.run + bin_offsets, self.spec.bins
            )
            features = (
                feature_indices
                if self.model.is_boosted
                else self.offered[nodes, feature_indices]
            )
            node_index = (
                self.tree + (nodes >> self.level),
                2**self.level - 1 + nodes % 2**self.level,
            )
            self.last_left[node_index], self.model.split_features[node_index] = (
                split_bins,
                features,
            )
            self.model.thresholds[node_index] = _ordinals_to_doubles(
                self.quantiles[features, split_bins]
            )
        if self.level == self.spec.depth - 1:
            leaf_sums = np.array([left_totals, node_totals[0] - left_totals]).T.reshape(
                -1, 2**self.spec.depth
            )
            learning_rate = self.spec.learning_rate if self.model.is_boosted else 1
            leaves = (
                learning_rate
                * self._shrunk(leaf_sums.real)
                / (leaf_sums.imag + self.l2)
            )
            self.model.leaves[self.tree : self.tree + self.abreast] = leaves

    def _run_gains(
        self,
        histograms: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        node_totals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate end-of-run split gain and a gain upper bound, per node and run.

        Within a run, the cumulative gradient deviates from the midpoint of its start and end values
        by at most half the sum of the absolute bin gradients.
        """
        shape = (len(node_totals), -1)
        node_totals = node_totals[:, None]
        before = before.reshape(shape)
        after = after.reshape(shape)
        max_deviation = np.abs(histograms.real).reshape(-1, self.run) @ (
            self.running[-1] / 2
        )
        max_deviation = max_deviation.reshape(shape)
        midpoint = (before.real + after.real) * 0.5
        min_left_hessian = np.maximum(before.imag + self.l2, self.least + self.l2)
        min_right_hessian = (
            np.maximum(node_totals.imag - after.imag, self.least) + self.l2
        )
        end_gain = after.real**2 / (after.imag + self.l2)
        end_gain += (node_totals.real - after.real) ** 2 / min_right_hessian
        upper_bound = (np.abs(midpoint) + max_deviation) ** 2 / min_left_hessian
        upper_bound += (
            np.abs(node_totals.real - midpoint) + max_deviation
        ) ** 2 / min_right_hessian
        return end_gain, upper_bound

    def _cuts(
        self,
        histograms: np.ndarray,
        runs: np.ndarray,
        before: np.ndarray,
        totals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left-child sums and split gain per bin and run. Invalid splits have gain 0."""
        cells = histograms.take(runs * self.run + np.arange(self.run)[:, None], axis=1)
        left = (self.running @ cells.view(float)).view(complex)
        left += before.take(runs, axis=1)[:, None]
        gradient = left[0].real.copy()
        hessian = left[0].imag.copy()
        sizes = hessian if self.model.is_boosted else left[-1].imag
        gains = self._gain(gradient, hessian)
        gains += self._gain(totals[0].real - gradient, totals[0].imag - hessian)
        is_valid = (sizes >= self.least) & (sizes <= totals[-1].imag - self.least)
        return left[0], gains * (is_valid & (cells[-1].imag > 0))

    def _gain(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._shrunk(first) ** 2 / (second + self.l2)

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - gradient.clip(-self.l1, self.l1) if self.l1 else gradient

    def _offered(self) -> np.ndarray:
        """Sample the candidate split features for each node at the current level."""

        def sample_features(rng: np.random.Generator) -> np.ndarray:
            shuffled = rng.random((2**self.level, len(FEATURES))).argsort()
            return np.sort(shuffled[:, : self.spec.split_features])

        return self._drawn(1 + self.level, sample_features)

    def _drawn(
        self, step: int, sampler: Callable[[np.random.Generator], object]
    ) -> np.ndarray:
        """Return this step's random draws, concatenated across the trees in the current batch."""
        cache = (
            {} if self.draws is None else self.draws.setdefault((self.spec, step), {})
        )
        trees = range(self.tree, min(self.tree + self.abreast, self.spec.trees))
        for tree in trees:
            if tree not in cache:
                cache[tree] = sampler(
                    np.random.default_rng([self.spec.seed, tree, step])
                )
        return np.concatenate([cache[tree] for tree in trees])

    def _nodes(self, cache: dict, tree: int, level: int) -> np.ndarray:
        """Return each sample's node at ``level`` in each tree, numbered across the batch."""
        bins = cache["bins"]
        trees = slice(tree, tree + self.abreast)
        features = self.model.split_features[trees]
        split_bins = self.last_left[trees]
        if cache["at"][0] != tree:
            cache.update(
                at=(tree, 0),
                nodes=np.arange(len(split_bins))[:, None].repeat(len(bins), 1),
            )
        row_offsets = np.arange(0, bins.size, len(FEATURES))
        nodes = cache["nodes"]
        for depth in range(cache["at"][1], level):
            level_slice = slice(2**depth - 1, 2 ** (depth + 1) - 1)
            sample_bins = bins.take(
                row_offsets + features[:, level_slice].astype(np.intp).take(nodes)
            )
            nodes = (
                nodes
                + nodes
                + (
                    sample_bins
                    > split_bins[:, level_slice].astype(bins.dtype).take(nodes)
                )
            )
        cache.update(at=(tree, level), nodes=nodes)
        return nodes.ravel()


def _split_into_chunks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    chunk_size = _MAX_CELLS_PER_CHUNK // cells_per_row
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _ordinals_to_doubles(ordinals: np.ndarray) -> np.ndarray:
    """Decode doubles from their order-preserving uint64 encoding."""
    return np.where(ordinals >> 63, ordinals ^ np.uint64(2**63), ~ordinals).view(float)
