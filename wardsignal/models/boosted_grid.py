"""Train gradient-boosted trees for many hyperparameter settings and training sets in shared passes.

Spark ML makes one pass per level of every tree of every model. Here, one pass computes the next
level's histograms for all models, and tasks return only those histograms. Feature binning and row
sampling match Spark ML, so each setting is evaluated on the trees that ``BoostedTrees`` would fit.
Only tie-breaking between equal-gain splits differs: it depends on floating-point rounding in
Spark ML, while this module picks the first split.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.functions.sql_text import double_sql
from wardsignal.models.encoding import TrainingSet, training_task_count
from wardsignal.models.families import BoostedPath, BoostedTrees, FittedModel
from wardsignal.models.sums import map_over_rows

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Depth is capped because a level's histograms cover all its nodes. Bin indices must fit in a
# byte, and a feature can get a few more bins than requested.
_MAX_DEPTH = 6
_MAX_BINS = 128
_MAX_PATHS_PER_GROUP = 8

_THRESHOLD_SAMPLE_ROWS = 10_000
_TREES_PER_CHECKPOINT = 25
_MOST_COLLECTED_BYTES = 32 * 2**20

# Multiples of this step sum exactly as doubles, so the trees do not depend on summation order.
_RESIDUAL_STEP = 2.0**-30

# For each node in a level: the split feature and the last bin assigned to the left child.
type Level = tuple[np.ndarray, np.ndarray]
# A tree's levels and each leaf's contribution to the margin.
type Tree = tuple[list[Level], np.ndarray]
# A training set's index, then a batch of its rows: bin indices, labels as -1 or 1, a subsampling
# bitmask (one bit per tree and row), and each model's current margins.
type Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def group_paths(paths: Iterable[BoostedPath]) -> tuple[list[tuple], list[BoostedPath]]:
    """Return groups of compatible paths for ``fit_path_group``, and the unsupported paths."""
    compatible, unsupported = defaultdict(list), []
    for path in paths:
        settings = path.longest
        settings.classifier()._transfer_params_to_java()  # Triggers Spark ML parameter validation.
        within_limits = (
            0 < settings.max_depth <= _MAX_DEPTH and settings.max_bins <= _MAX_BINS
        )
        has_trees = all(candidate.trees > 0 for candidate in path.candidates.values())
        if within_limits and has_trees and settings.split_features == "all":
            compatible[settings.max_bins, settings.seed, settings.subsample].append(
                path
            )
        else:
            unsupported.append(path)
    return [
        batch
        for group in compatible.values()
        for batch in batched(group, _MAX_PATHS_PER_GROUP)
    ], unsupported


def fit_path_group(
    training_sets: Sequence[TrainingSet], paths: Sequence[BoostedPath]
) -> list[FittedModel]:
    """Fit a group of paths on each training set. Each row is scored once per ``candidate``."""
    settings = [path.longest for path in paths]
    longest = max(settings, key=lambda params: params.trees)
    thresholds = [
        _find_split_thresholds(training, longest) for training in training_sets
    ]
    shape = training_sets[0].width, 1 + max(
        len(edges) for per_set in thresholds for edges in per_set
    )
    spark = training_sets[0].vectors.sparkSession
    rdds = [
        _build_blocks(n, t, thresholds[n], longest, len(paths))
        for n, t in enumerate(training_sets)
    ]
    num_partitions = training_task_count(
        spark, sum(training.size for training in training_sets)
    )
    blocks = spark.sparkContext.union(rdds).coalesce(num_partitions)

    ensembles = [[[] for _ in paths] for _ in training_sets]
    cached_rdds = []
    try:
        for tree_nbr in range(longest.trees):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if tree_nbr and tree_nbr % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            active_models = {
                (set_index, model_index): params
                for set_index in range(len(training_sets))
                for model_index, params in enumerate(settings)
                if tree_nbr < params.trees
            }
            trees = _grow_trees(blocks, tree_nbr, active_models, shape)
            for (set_index, model_index), tree in trees.items():
                ensembles[set_index][model_index].append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_margins, trees))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return [
        _build_fitted_model(paths, *fitted)
        for fitted in zip(thresholds, ensembles, strict=True)
    ]


def _find_split_thresholds(
    training: TrainingSet, settings: BoostedTrees
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from the quantiles of a bounded, seeded sample."""
    bins = min(settings.max_bins, training.size)
    fraction = min(max(bins**2, _THRESHOLD_SAMPLE_ROWS) / training.size, 1.0)
    rows = training.vectors.select(vector_to_array(F.col("features")))
    if fraction < 1:
        # Use the JVM sampler because PySpark's samplers would select different rows than Spark ML.
        spark = rows.sparkSession
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            settings.seed
        ).nextInt()
        sample = rows._jdf.javaRDD().sample(False, fraction, seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
        )
    values = np.array([row[0] for row in rows.collect()])
    return [
        _quantile_thresholds(column, fraction * training.size, bins)
        for column in values.T
    ]


def _quantile_thresholds(drawn: np.ndarray, expected: float, bins: int) -> np.ndarray:
    """Return midpoints between values at the sample's quantiles.

    The nonzero values are padded with zeros up to the ``expected`` sample size.
    """
    values, counts = np.unique(drawn[drawn != 0], return_counts=True)
    zero_count = expected - counts.sum()
    if zero_count > 100 * np.finfo(float).eps * counts.sum():
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    thresholds = []
    target = expected / bins
    cumulative = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative, cumulative[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += expected / bins
    return np.array(thresholds)


def _build_blocks(
    number: int,
    training: TrainingSet,
    thresholds: list[np.ndarray],
    settings: BoostedTrees,
    num_models: int,
) -> RDD[Block]:
    """Pack the training rows into blocks, using one byte per binned feature."""
    width = training.width
    num_trees = settings.trees
    fraction_sql = double_sql(settings.subsample)
    mask_sql = ", ".join(
        f"rand({settings.seed + 1 + tree}L) < {fraction_sql}"
        for tree in range(num_trees)
    )
    rows = training.vectors.select(
        vector_to_array(F.col("features")).alias("values"),
        F.expr("tinyint(2 * label - 1) AS sign"),
        F.expr(f"array({mask_sql}) AS drawn"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = _bin_features(
                batch[0].flatten().to_numpy().reshape(-1, width), thresholds
            )
            sample_mask = (
                batch[2].flatten().to_numpy(zero_copy_only=False).reshape(-1, num_trees)
            )
            arrays = {
                "bins": bins,
                "signs": batch[1].to_numpy(),
                "drawn": np.packbits(sample_mask.T, 1),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def unpack(row: Sequence[bytes]) -> Block:
        bins, signs, sample_mask = map(
            np.frombuffer, row, (np.uint8, np.int8, np.uint8)
        )
        margins = np.zeros((num_models, len(signs)))
        return (
            number,
            bins.reshape(-1, width),
            signs,
            sample_mask.reshape(num_trees, -1),
            margins,
        )

    return rows.mapInArrow(pack, "bins binary, signs binary, drawn binary").rdd.map(
        unpack
    )


def _grow_trees(
    blocks: RDD[Block],
    tree_nbr: int,
    models: Mapping[tuple[int, int], BoostedTrees],
    shape: tuple[int, int],
) -> dict[tuple[int, int], Tree]:
    """Grow the next tree of each model, making one pass per level.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger one is
    derived from the parent's histogram.
    """
    levels = {key: [] for key in models}
    histograms = {}
    trees = {}
    node_masks = {key: np.ones(1, bool) for key in models}
    while node_masks:
        requests = {key: (levels[key], mask) for key, mask in node_masks.items()}
        histogram_bytes = (
            sum(mask.sum() for mask in node_masks.values()) * 16 * math.prod(shape)
        )
        reduce_depth = (
            1
            if histogram_bytes * blocks.getNumPartitions() <= _MOST_COLLECTED_BYTES
            else 2
        )
        aggregate = partial(_compute_level_histograms, tree_nbr, requests, shape)
        new_histograms = blocks.mapPartitions(aggregate).treeReduce(
            _merge_histograms, reduce_depth
        )
        for key in requests:
            if levels[key]:
                smaller = np.repeat(new_histograms[key], 2, axis=1)
                larger = np.repeat(histograms[key], 2, axis=1) - smaller
                new_histograms[key] = np.where(
                    node_masks[key][:, None, None], smaller, larger
                )
            histograms[key], settings = new_histograms[key], models[key]
            level, (counts, totals) = _find_best_splits(
                histograms[key], settings.min_leaf_rows
            )
            levels[key].append(level)
            left_is_smaller = counts[::2] <= counts[1::2]
            node_masks[key] = np.column_stack(
                [left_is_smaller, ~left_is_smaller]
            ).ravel()
            if len(levels[key]) == settings.max_depth:
                weight = settings.learning_rate if tree_nbr else 1
                trees[key] = levels[key], weight * (totals / np.maximum(counts, 1))
                del node_masks[key]
    return trees


def _compute_level_histograms(
    tree_nbr: int, asked: Mapping, shape: tuple[int, int], blocks: Iterable[Block]
) -> Iterator[dict]:
    """Compute each model's sampled row counts and residual sums by node, feature and bin."""
    histograms, cells_per_node = {}, math.prod(shape)
    offsets = np.arange(0, cells_per_node, shape[1])
    for set_index, bins, signs, sample_mask, margins in blocks:
        sampled_rows = np.flatnonzero(np.unpackbits(sample_mask[tree_nbr]))
        bins = bins.take(sampled_rows, axis=0)
        for model_index, margin in enumerate(margins):
            if (set_index, model_index) not in asked:
                continue
            levels, node_mask = asked[set_index, model_index]
            nodes = _find_node_indices(bins, levels)
            selected = np.flatnonzero(node_mask[nodes])
            residuals = sign = signs[sampled_rows[selected]]
            if tree_nbr:
                residuals = (
                    4 * sign / (1 + np.exp(2 * sign * margin[sampled_rows[selected]]))
                )
            residuals = np.rint(residuals / _RESIDUAL_STEP) * _RESIDUAL_STEP
            cell_indices = bins.take(selected, axis=0) + offsets
            cell_indices += (nodes[selected] // 2 * cells_per_node)[:, None]
            hist = histograms.setdefault(
                (set_index, model_index), np.zeros((2, node_mask.sum(), *shape))
            )
            for total, weights in zip(
                hist, (None, np.repeat(residuals, shape[0])), strict=True
            ):
                total += np.bincount(cell_indices.ravel(), weights, total.size).reshape(
                    total.shape
                )
    yield histograms


def _merge_histograms(some: dict, others: dict) -> dict:
    return some | {
        key: some[key] + hist if key in some else hist for key, hist in others.items()
    }


def _find_best_splits(
    histograms: np.ndarray, min_leaf_rows: int
) -> tuple[Level, np.ndarray]:
    """Return each node's best split by variance reduction, and each child's count and residual sum.

    If no split improves a node, all its rows go to the left child.
    """
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    (left_count, left_sum), (right_count, right_sum) = left, right
    mean_diffs = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
        right_count, 1
    )
    is_valid = np.minimum(left_count, right_count) >= min_leaf_rows
    gains = (is_valid * left_count * right_count * mean_diffs**2).reshape(
        len(mean_diffs), -1
    )
    bins = histograms.shape[-1]
    features, split_bins = np.divmod(
        np.where(gains.any(1), gains.argmax(1), bins - 1), bins
    )
    children = [
        side[:, np.arange(len(gains)), features, split_bins] for side in (left, right)
    ]
    return (features, split_bins), np.stack(children, axis=-1).reshape(2, -1)


def _bin_features(values: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    return np.column_stack(list(map(np.searchsorted, thresholds, values.T))).astype(
        np.uint8
    )


def _find_node_indices(bins: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """Return the left-to-right index of the node each row reaches after traversing ``levels``."""
    nodes = np.zeros(len(bins), int)
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    for features, split_bins in levels:
        nodes = 2 * nodes + (
            bins.take(row_offsets + features[nodes]) > split_bins[nodes]
        )
    return nodes


def _update_margins(trees: Mapping[tuple[int, int], Tree], block: Block) -> Block:
    set_index, bins, signs, sample_mask, margins = block
    margins = margins.copy()
    for (tree_set_index, model_index), (levels, leaf_values) in trees.items():
        if tree_set_index == set_index:
            margins[model_index] += leaf_values[_find_node_indices(bins, levels)]
    return set_index, bins, signs, sample_mask, margins


def _build_fitted_model(
    paths: Sequence[BoostedPath],
    thresholds: list[np.ndarray],
    ensembles: Sequence[list[Tree]],
) -> FittedModel:
    models = {
        key: ensemble[: candidate.trees]
        for path, ensemble in zip(paths, ensembles, strict=True)
        for key, candidate in path.candidates.items()
    }

    def predict_margins(values: np.ndarray) -> np.ndarray:
        bins = _bin_features(values, thresholds)
        tree_outputs = (
            (leaves[_find_node_indices(bins, levels)] for levels, leaves in m)
            for m in models.values()
        )
        return np.column_stack(list(map(sum, tree_outputs)))

    def score(vectors: DataFrame) -> DataFrame:
        margin_map_sql = (
            f"map_from_arrays(array({', '.join(map(str, models))}), _margins)"
        )
        probability_sql = "1 / (1 + exp(-2 * _margin)) AS probability"
        return (
            map_over_rows(
                vectors, vector_to_array(F.col("features")), predict_margins, "_margins"
            )
            .selectExpr(
                *vectors.columns, f"explode({margin_map_sql}) AS (candidate, _margin)"
            )
            .selectExpr(*vectors.columns, "candidate", probability_sql)
        )

    return FittedModel(models, score)
