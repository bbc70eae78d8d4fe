"""A single boosting pass: compute statistics per row block, then derive splits and leaf values from their totals.

Trees are grown in pipelined batches called *waves*. Each pass starts a new wave, adds a level to each active wave, and
computes the leaf values of the oldest. A model of 1000 trees of depth 6 therefore takes 106 passes instead of 6000.

Each level's split is chosen from histograms of the residuals of the finished trees. A wave's leaf values are
sequential Newton steps: the weight shared by two trees' leaves determines how much of the later tree's residual
the earlier tree has already removed.

Residuals, weights and leaf values are quantized to integer multiples of a small step. Their sums are therefore
exact, and the model does not depend on how rows are partitioned into blocks and tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from termwatch.models.settings import ModelSettings
from termwatch.models.trees import compute_node_indices

NUM_BINS = 32

_QUANTIZATION_STEP = 2.0**-20
# A wave's first tree takes the best split. The others scale each input's gain by a random factor between this and 1.
_LEAST_FAVOUR = 0.5
_TREE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BoostingPass:
    """State of boosting pass ``number`` for a group of models. The first axis of every array is the model index.

    Holds only the trees not yet included in the saved margins. ``slots`` index each model's ``input_counts`` inputs,
    and ``borders`` are bin thresholds. A level without a split uses the last bin, which no value exceeds.
    """

    settings: ModelSettings
    number: int
    waves: dict[int, slice]
    class_sizes: np.ndarray
    input_counts: list[int]
    slots: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    @property
    def finished_trees(self) -> int:
        return self.leaves.shape[1]

    def margins(
        self, model: int, bins: np.ndarray, saved_margins: np.ndarray
    ) -> np.ndarray:
        """Return the log odds predicted by all finished trees for a block's rows."""
        margins = saved_margins.copy()
        for batch_start in range(0, self.finished_trees, _TREE_BATCH_SIZE):
            batch = model, slice(
                batch_start, min(batch_start + _TREE_BATCH_SIZE, self.finished_trees)
            )
            nodes = compute_node_indices(self.slots[batch], self.borders[batch], bins)
            # Process one tree at a time to keep its leaf values in the CPU cache.
            for leaf_values, leaf_indices in zip(
                self.leaves[batch].astype(float), nodes
            ):
                margins += leaf_values.take(leaf_indices)
        return margins

    def sums(
        self,
        model: int,
        bins: np.ndarray,
        labels: np.ndarray,
        saved_margins: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute a block's residual and weight sums for each of the ``waves``, which are keyed by current depth."""
        probabilities = (1 + np.tanh(self.margins(model, bins, saved_margins) / 2)) / 2
        class_weights = self.class_sizes[model].max() / self.class_sizes[model][labels]
        amounts = _quantize(
            class_weights
            * np.stack([labels - probabilities, probabilities * (1 - probabilities)])
        )
        sums = []
        for level, trees in self.waves.items():
            nodes = compute_node_indices(
                self.slots[model, trees, :level],
                self.borders[model, trees, :level],
                bins,
            )
            if level == self.settings.depth:
                sums.append(_leaf_sums(nodes.astype(np.intp), 2**level, amounts))
            elif level == 0:
                sums.append(
                    _root_histograms(bins, self._draw(model, level)[0], amounts)
                )
            else:
                sums.append(
                    _histograms(
                        bins[self._draw(model, level)[0]], nodes, 2**level, amounts
                    )
                )
        return sums

    def decide(self, model: int, level: int, sums: np.ndarray) -> np.ndarray:
        """Compute a wave's next splits from the model's total sums, or its leaf values and covers at full depth."""
        return (
            self._leaves(sums)
            if level == self.settings.depth
            else self._splits(model, level, sums)
        )

    def _tree_count(self, level: int) -> int:
        return self.waves[level].stop - self.waves[level].start

    def _draw(self, model: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample candidate inputs and gain factors for each tree in a wave, using the same seed in every task."""
        rng = np.random.default_rng([self.settings.seed % 2**64, self.number, level])
        shuffled = rng.random(
            (self._tree_count(level), self.input_counts[model])
        ).argsort(axis=1)
        inputs = shuffled[:, : self.settings.inputs_per_split]
        gain_factors = rng.uniform(_LEAST_FAVOUR, 1, inputs.shape)
        gain_factors[0] = 1
        return inputs, gain_factors

    def _splits(self, model: int, level: int, sums: np.ndarray) -> np.ndarray:
        def compute_gain(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return (residuals**2 / (weights + self.settings.leaf_penalty)).sum(
                axis=1
            ) / 2

        splits = []
        for inputs, gain_factors, histogram in zip(
            *self._draw(model, level), sums.reshape(self._tree_count(level), -1)
        ):
            left_sums = histogram.reshape(2, NUM_BINS, 2**level, len(inputs)).cumsum(
                axis=1
            )
            totals = left_sums[:, -1:]
            gains = (
                compute_gain(*left_sums)
                + compute_gain(*(totals - left_sums))
                - compute_gain(*totals)
                - self.settings.min_split_gain
            )
            border, input_index = divmod((gains * gain_factors).argmax(), len(inputs))
            splits.append(
                (
                    inputs[input_index],
                    border if gains[border, input_index] > 0 else NUM_BINS - 1,
                )
            )
        return np.array(splits, float).T

    def _leaves(self, sums: np.ndarray) -> np.ndarray:
        tree_count = self._tree_count(self.settings.depth)
        leaf_count = 2**self.settings.depth
        per_tree_sums, pairwise_weights = np.split(sums, [2 * tree_count * leaf_count])
        residuals, covers = per_tree_sums.reshape(2, tree_count, leaf_count)
        overlaps = dict(
            zip(
                combinations(range(tree_count), 2),
                pairwise_weights.reshape(-1, leaf_count, leaf_count),
            )
        )
        leaf_values = np.zeros((tree_count, leaf_count))
        for tree in range(tree_count):
            correction = sum(
                (leaf_values[earlier, :, None] * overlaps[earlier, tree]).sum(axis=0)
                for earlier in range(tree)
            )
            newton_step = (residuals[tree] - correction) / (
                covers[tree] + self.settings.leaf_penalty
            )
            leaf_values[tree] = _quantize(self.settings.learning_rate * newton_step)
        return np.stack([leaf_values, covers])


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _histograms(
    bins: np.ndarray, nodes: np.ndarray, node_count: int, amounts: np.ndarray
) -> np.ndarray:
    """Sum residuals and weights by tree, bin, node and input. ``bins`` has shape (trees, inputs, rows)."""
    tree_count, input_count, _ = bins.shape
    # Pack residuals and weights into complex numbers to accumulate both in a single pass.
    sums = np.zeros((tree_count, input_count * node_count * NUM_BINS), complex)
    packed_amounts = np.tile(amounts[0] + 1j * amounts[1], input_count)
    index_dtype = np.min_scalar_type(sums.shape[1])
    input_offsets = np.arange(
        0, sums.shape[1], node_count * NUM_BINS, dtype=index_dtype
    )[:, None]
    for tree_sums, tree_bins, node_offsets in zip(
        sums, bins, nodes.astype(index_dtype) * NUM_BINS
    ):
        np.add.at(
            tree_sums,
            (input_offsets + node_offsets + tree_bins).ravel().astype(np.intp),
            packed_amounts,
        )
    return (
        sums.view(float)
        .reshape(tree_count, input_count, node_count, NUM_BINS, 2)
        .transpose(0, 4, 3, 2, 1)
        .ravel()
    )


def _root_histograms(
    bins: np.ndarray, inputs: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Compute ``_histograms`` for unsplit trees. They share the same root, so each input is aggregated only once."""
    unique_inputs, inverse_indices = np.unique(inputs, return_inverse=True)
    sums = _histograms(
        bins[unique_inputs][None], np.zeros_like(bins[:1]), 1, amounts
    ).reshape(2, NUM_BINS, -1)
    return (
        sums[..., inverse_indices.reshape(inputs.shape)].transpose(2, 0, 1, 3).ravel()
    )


def _leaf_sums(leaf_indices: np.ndarray, size: int, amounts: np.ndarray) -> np.ndarray:
    """Sum residuals and weights by tree and leaf, then append the weights per leaf pair for every pair of trees."""
    per_tree_sums = [
        np.bincount(indices, amount, size)
        for amount in amounts
        for indices in leaf_indices
    ]
    pairwise_weights = [
        np.bincount(earlier * size + later, amounts[1], size**2)
        for earlier, later in combinations(leaf_indices, 2)
    ]
    return np.concatenate(per_tree_sums + pairwise_weights)
