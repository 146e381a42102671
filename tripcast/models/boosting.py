"""Data-parallel gradient boosting with a softmax loss (Chen and Guestrin, KDD 2016).

MLlib's boosted trees are binary classifiers and grow one tree at a time, so tuning a twelve-class model would take
tens of thousands of passes over the data. Here one pass builds a whole tree level for every class of every model
that shares the same training rows. The rows stay cached on the executors as binned blocks with their running scores.
Each pass aggregates gradients per node and bin, and only these histograms, whose size is independent of the row
count, are merged and used to choose the splits.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from queue import Empty, SimpleQueue
from typing import Self

import numpy as np
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from tripcast.models.binning import Bins, fit_bins
from tripcast.models.blocks import (
    BLOCK_STORAGE_LEVEL,
    MAX_BLOCK_ROWS,
    cached_blocks,
    preserialise,
)
from tripcast.models.forest import Forest
from tripcast.models.histograms import (
    RoundSampling,
    merge_partial_histograms,
    apply_trees,
    merge_partials,
    pack_block,
    sample_rows,
    select_rows,
    sum_nodes,
)
from tripcast.models.splitting import FitSpec, TreeBuilder, Regularisation
from tripcast.operators.vectors import FEATURES
from tripcast.session import preferring

CHECKPOINT_EVERY = 10

# Scores (rows x classes x models) per task: enough to amortise task overhead, but few enough to cache easily.
MIN_SCORES_PER_TASK = 60_000
MAX_SCORES_PER_TASK = 30_000_000

# Partial histograms are tree-reduced on the executors with this fan-in until their worst-case size fits the limit.
MERGE_FAN_IN = 32
MAX_COLLECTED_BYTES = 128 * 2**20

# Per-task memory budget for the histograms of one pass. A tree level that exceeds it takes several passes.
MAX_HISTOGRAM_BYTES = 2**27
_BYTES_PER_SUM = 20

# Each running fold collects its own histograms, so this bounds the driver memory used for split finding.
MAX_CONCURRENT_FOLDS = 3

# Use full-size blocks: each pass has a fixed cost per block and tree, amortised only over the rows left after
# fold filtering and subsampling.
_FULL_BLOCKS = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(MAX_BLOCK_ROWS)}


class Booster:
    """Trains several models on rows of (id, label, features), plus `fold` if any model holds out a fold.

    Models that hold out different folds run as concurrent Spark jobs, so the executors aggregate one fold's
    histograms while the driver chooses splits for another. The rows are shuffled and binned once for all models.

    Use it as a context manager to unpersist the cached rows on exit. `start` resumes from saved forests and
    gives the same result as an uninterrupted run.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_classes: int,
        n_features: int,
        specs: Sequence[FitSpec],
        regularisation: Regularisation = Regularisation(),
        start: Sequence[Forest] | None = None,
    ):
        n_rows, n_labelled = rows.agg(count("*"), count("label")).first()
        if n_classes < 1 or n_labelled < n_rows:
            raise ValueError(
                f"Training needs rows that all have a label; {n_labelled} of {n_rows} do."
            )
        self.forests = list(
            start or (Forest.empty(n_classes, spec.max_depth) for spec in specs)
        )
        self._spark = rows.sparkSession
        self._by_fold = defaultdict(list)
        for model_id, spec in enumerate(specs):
            self._by_fold[spec.held_out].append(model_id)
        bins = fit_bins(rows, n_rows, n_features, regularisation.max_bins)
        cores = math.ceil(
            self._spark.sparkContext.defaultParallelism
            / min(len(self._by_fold), MAX_CONCURRENT_FOLDS)
        )
        n_partitions = _choose_num_partitions(
            n_rows * n_classes * max(map(len, self._by_fold.values())), cores
        )
        train_flags = (
            _training_fold_filter(held_out).alias(f"seen_{flag}")
            for flag, held_out in enumerate(self._by_fold)
        )
        train_df = rows.select(
            xxhash64("id").alias("seed"),
            col("label").cast("short"),
            FEATURES,
            *train_flags,
        )
        pack_fn = partial(pack_block, bins=bins, forests=self.forests)
        with preferring(self._spark, _FULL_BLOCKS):
            self._blocks = cached_blocks(
                train_df.repartition(n_partitions, "seed"), pack_fn
            )
            # Materialise the cache now so that concurrent folds do not each repeat the binning.
            self._blocks.count()
        self._cohorts = []
        for flag, model_ids in enumerate(self._by_fold.values()):
            select_fn = partial(
                select_rows, flag=flag, models=model_ids, n_classes=n_classes
            )
            group_args = [specs[model_id] for model_id in model_ids], [
                self.forests[model_id] for model_id in model_ids
            ]
            self._cohorts.append(
                _ModelGroup(
                    self._blocks,
                    select_fn,
                    n_classes,
                    n_features,
                    bins,
                    regularisation,
                    *group_args,
                )
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for group in self._cohorts:
            group.release()
        self._blocks.unpersist()

    def grow_to(self, rounds: int) -> list[Forest]:
        """Train every model until it has `rounds` boosting rounds, and return the forests."""
        waiting = SimpleQueue()
        for group in self._cohorts:
            waiting.put(group)
        with ThreadPoolExecutor(MAX_CONCURRENT_FOLDS) as pool:
            # Each thread gets its own copy of the caller's job group and scheduler pool.
            targets = (
                inheritable_thread_target(self._spark)(_train_round_robin)
                for _ in range(MAX_CONCURRENT_FOLDS)
            )
            for future in [pool.submit(target, waiting, rounds) for target in targets]:
                future.result()
        forests_by_id = {}
        for model_ids, group in zip(self._by_fold.values(), self._cohorts, strict=True):
            forests_by_id.update(zip(model_ids, group.forests, strict=True))
        self.forests = [forests_by_id[model_id] for model_id in sorted(forests_by_id)]
        return self.forests


class _ModelGroup:
    """Models with the same training rows, which share cached blocks and every pass over them."""

    def __init__(
        self,
        blocks: RDD,
        select_fn: Callable,
        n_classes: int,
        n_features: int,
        bins: Bins,
        regularisation: Regularisation,
        specs: Sequence[FitSpec],
        forests: list[Forest],
    ):
        self.forests = forests
        self._fits = specs
        self._regularisation = regularisation
        self._n_classes = n_classes
        self._n_features = n_features
        self._bins = bins
        self._partitions = blocks.getNumPartitions()
        self._state = blocks.map(partial(select_fn, draw=tuple(self._draw()))).persist(
            BLOCK_STORAGE_LEVEL
        )
        self._sampled = self._state
        self._previous = None
        self._broadcasts = []
        self._sum_nodes = preserialise(sum_nodes)
        self._apply_trees = preserialise(apply_trees)
        self._sample_rows = preserialise(sample_rows)

    def release(self) -> None:
        """Unpersist the cached blocks and the broadcast trees."""
        self._release_previous()
        self._sampled.unpersist()
        self._state.unpersist()
        self._release_broadcasts(keep=0)

    def grow(self) -> None:
        """Add one boosting round to every model."""
        builder = self._grow_round()
        self.forests = [
            old.followed_by(new)
            for old, new in zip(self.forests, builder.as_forests(), strict=True)
        ]
        self._advance(builder)

    def _grow_round(self) -> TreeBuilder:
        builder = TreeBuilder(
            self._fits, self._n_classes, self._bins, self._regularisation
        )

        def grow_subtrees(
            nodes: np.ndarray, histograms: np.ndarray, level: int
        ) -> None:
            parents, smaller, larger = builder.split_nodes(nodes, histograms, level)
            for batch in self._parts(len(parents)):
                # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
                smaller_hists = self._sum(builder, smaller[batch], level)
                children = np.append(smaller[batch], larger[batch])
                grow_subtrees(
                    children,
                    np.vstack(
                        [smaller_hists, histograms[parents[batch]] - smaller_hists]
                    ),
                    level + 1,
                )

        for roots in (
            builder.roots()[batch] for batch in self._parts(len(builder.roots()))
        ):
            root_hists = self._sum(builder, roots, 0)
            self._release_previous()
            builder.set_totals(roots, root_hists[:, -1])
            if builder.depth and len(self._bins.feature):
                grow_subtrees(roots, root_hists, 1)
        builder.extend_leaves()
        return builder

    def _parts(self, n_nodes: int) -> list[slice]:
        """Split nodes into batches whose histograms fit the memory budget. Batches are grown depth-first."""
        batch_size = max(
            1, MAX_HISTOGRAM_BYTES // ((len(self._bins.feature) + 1) * _BYTES_PER_SUM)
        )
        return [
            slice(start, start + batch_size) for start in range(0, n_nodes, batch_size)
        ]

    def _draw(self) -> RoundSampling:
        """Sample rows and features for the next round. A model's sample does not depend on the other models."""
        rng = np.random.default_rng([self._regularisation.seed, self.forests[0].rounds])
        row_salt = rng.integers(2**64, dtype=np.uint64)
        priority = rng.random((self._n_classes, self._n_features))
        models_by_features = defaultdict(list)
        for model_id, spec in enumerate(self._fits):
            models_by_features[spec.positions].append(model_id)
        bin_masks = []
        for positions, model_ids in models_by_features.items():
            candidates = (
                np.arange(self._n_features)
                if positions is None
                else np.array(positions, int)
            )
            n_sampled = math.ceil(len(candidates) * self._regularisation.feature_share)
            feature_mask = np.zeros(priority.shape, bool)
            np.put_along_axis(
                feature_mask,
                candidates[priority[:, candidates].argsort(axis=1)[:, :n_sampled]],
                True,
                axis=1,
            )
            mask_with_totals = np.column_stack(
                [feature_mask[:, self._bins.feature], np.ones(self._n_classes, bool)]
            )
            bin_masks.append((model_ids, mask_with_totals))
        return RoundSampling(bin_masks, row_salt, self._regularisation.row_share)

    def _sum(self, builder: TreeBuilder, nodes: np.ndarray, level: int) -> np.ndarray:
        """Aggregate histograms for the given nodes of a level in one Spark job. The last bin holds the totals."""
        shape = len(nodes), len(self._bins.feature) + 1
        n_partitions = self._partitions
        max_partial_bytes = math.prod(shape) * _BYTES_PER_SUM
        kwargs = {
            "bins": tuple(self._bins),
            "level": level,
            "splits": builder.split,
            "slots": builder.slots_for(nodes),
        }
        partials = self._sampled.mapPartitions(partial(self._sum_nodes, **kwargs))
        while (
            n_partitions > 1 and n_partitions * max_partial_bytes > MAX_COLLECTED_BYTES
        ):
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            partials = partials.repartition(n_partitions).mapPartitions(
                partial(merge_partials, shape=shape)
            )
        return merge_partial_histograms(partials.collect(), shape)

    def _advance(self, builder: TreeBuilder) -> None:
        """Lazily add the new trees to the scores. The old scores stay cached until the next pass has run the update."""
        if self._sampled is not self._state:
            self._sampled.unpersist()
        # Lost blocks are recomputed from the last checkpoint, so only the trees since then are needed.
        self._release_broadcasts(keep=CHECKPOINT_EVERY)
        # Broadcast the trees; in the closure they would be resent on every pass until the next checkpoint.
        broadcast = self._state.context.broadcast(
            (tuple(self._bins), builder.split, builder.value, tuple(self._draw()))
        )
        self._broadcasts.append(broadcast)
        apply_fn = self._apply_trees
        sample_fn = self._sample_rows
        updated_rdd = self._state.map(
            lambda block: apply_fn(block, *broadcast.value[:-1])
        )
        self._previous, self._state = self._state, updated_rdd.persist(
            BLOCK_STORAGE_LEVEL
        )
        # Cache the samples separately so that a pass reads only the samples and a checkpoint writes only the state.
        self._sampled = self._state.map(
            lambda block: sample_fn(block, broadcast.value[-1])
        ).persist(BLOCK_STORAGE_LEVEL)
        if self.forests[0].rounds % CHECKPOINT_EVERY == 0:
            self._state.checkpoint()

    def _release_previous(self) -> None:
        if self._previous is not None:
            self._previous.unpersist()
            self._previous = None

    def _release_broadcasts(self, keep: int) -> None:
        while len(self._broadcasts) > keep:
            self._broadcasts.pop(0).unpersist()


def _train_round_robin(waiting: SimpleQueue, rounds: int) -> None:
    """Train the queued model groups one boosting round at a time, so they finish together without stragglers."""
    while True:
        try:
            group = waiting.get_nowait()
        except Empty:
            return
        if group.forests[0].rounds < rounds:
            group.grow()
            waiting.put(group)


def _training_fold_filter(held_out: int | None) -> Column:
    return (
        lit(True) if held_out is None else coalesce(col("fold") != held_out, lit(False))
    )


def _choose_num_partitions(n_scores: int, cores: int) -> int:
    """Choose a partition count that bounds scores per task. Above `cores`, round up to a multiple to avoid idle cores."""
    min_partitions = math.ceil(n_scores / MAX_SCORES_PER_TASK)
    if min_partitions > cores:
        return cores * math.ceil(min_partitions / cores)
    return max(2, min(cores, n_scores // MIN_SCORES_PER_TASK), min_partitions)
