"""Executor-side training: pack rows into blocks once, then aggregate gradient histograms per node and bin.

Gradients and Hessians are quantised to fixed point, which makes their sums exact: the model is bit-for-bit
reproducible regardless of partitioning or task retries. Each pair is packed into one 64-bit integer, so a single
scatter-add accumulates both. Final histograms store the pair as one complex number.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripcast.models.binning import Bins
from tripcast.models.forest import (
    NO_SPLIT,
    Forest,
    traverse_trees,
    extract_nonzero_entries,
    margins,
    gather_node_values,
    softmax,
)

# A block's fields, its scores [model, class, row] and its samples for the next boosting round. Cached and
# broadcast data uses plain tuples, which an executor can deserialise without this package.
ScoredBlock = tuple[tuple, np.ndarray, list[tuple]]

# A block's fields, its scores [class, row] for each model that already has trees, and per-row boolean flags.
BinnedBlock = tuple[tuple, list[np.ndarray | None], list[np.ndarray]]

# Sparse histograms: a bitmap of the non-zero cells, and those cells' sums in fixed-point units.
PartialHistogram = tuple[np.ndarray, np.ndarray]

_FIXED_POINT_SCALE = 2.0**16

# The Hessian takes the low bits and the gradient the rest. Neither overflows when summing up to _MAX_PACKED_ROWS rows.
_HESSIAN_BITS = 31
_MAX_PACKED_ROWS = 2**16 - 1

_BINS_PER_STRIP = 8


class Block(NamedTuple):
    """A few thousand training rows, indexed by bin: bin b holds `rows[starts[b]:starts[b + 1]]`.

    An extra, final bin holds every row. Its sums are the node totals, from which the sums for zero values are derived.
    """

    seed: np.ndarray
    label: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


class RoundSampling(NamedTuple):
    """Row and feature sampling for one boosting round.

    Each entry of `views` is (models, bins): a group of models that share the same bin mask [class, bin].
    """

    views: list[tuple[list[int], np.ndarray]]
    row_salt: np.uint64
    row_share: float


class BlockSample(NamedTuple):
    """A block's sampled rows for one view, with their derivatives [model, class, row] computed once for all levels.

    `block` holds only the entries of bins that at least one of the view's trees may use.
    `strips` stores the same entries in row-major order, as `n_strips` fixed-width strips per row, so the cost of a
    node's histogram is proportional to its row count. A row's last strip is filled with a padding bin, whose sums
    are discarded.
    """

    models: list[int]
    bins: np.ndarray
    block: tuple
    derivatives: np.ndarray
    strips: np.ndarray
    n_strips: np.ndarray


def pack_block(
    batch: pa.RecordBatch, bins: Bins, forests: Sequence[Forest]
) -> BinnedBlock:
    """Convert a batch of (seed, label, features, *flags) rows to a block and score it with the given forests."""
    # NumPy orders complex numbers by their real part first, so one search finds the bins of all features.
    edges = bins.feature + 1j * bins.upper
    row_idx, feature_idx, feature_values = extract_nonzero_entries(batch["features"])
    row_idx = np.append(row_idx, np.arange(len(batch))).astype(
        np.min_scalar_type(len(batch))
    )
    bin_idx = np.append(
        np.searchsorted(edges, feature_idx + 1j * feature_values),
        np.full(len(batch), len(edges)),
    )
    order = np.argsort(bin_idx.astype(np.min_scalar_type(len(edges))), kind="stable")
    starts = np.searchsorted(bin_idx[order], np.arange(len(edges) + 2))
    block = (
        batch["seed"].to_numpy(),
        batch["label"].to_numpy(),
        row_idx[order],
        starts,
    )
    scores = [
        margins(forest, batch["features"]) if forest.rounds else None
        for forest in forests
    ]
    return (
        block,
        scores,
        [flag.to_numpy(zero_copy_only=False) for flag in batch.columns[3:]],
    )


def select_rows(
    binned: BinnedBlock, flag: int, models: Sequence[int], n_classes: int, draw: tuple
) -> ScoredBlock:
    """Filter a block by `flag`, initialise the given models' scores and sample it for their first boosting round."""
    fields, initial_scores, flags = binned
    block = _select_rows(Block(*fields), flags[flag])
    scores = np.zeros((len(models), n_classes, len(block.label)), np.float32)
    for model_scores, model in zip(scores, models, strict=True):
        if initial_scores[model] is not None:
            model_scores[:] = initial_scores[model][:, flags[flag]]
    return tuple(block), scores, _build_samples(block, scores, RoundSampling(*draw))


def apply_trees(
    scored: ScoredBlock, bins: tuple, splits: np.ndarray, values: np.ndarray
) -> ScoredBlock:
    """Return the block with one boosting round's tree outputs added to its scores and its samples cleared."""
    block, scores, _ = scored
    n_nodes = splits.shape[-1]
    leaf_ids = _route_rows(
        Block(*block),
        Bins(*bins),
        splits.reshape(-1, n_nodes),
        n_nodes.bit_length() - 1,
    )
    updated_scores = gather_node_values(values.reshape(-1, n_nodes), leaf_ids).reshape(
        scores.shape
    )
    updated_scores += scores
    return block, updated_scores, []


def sample_rows(scored: ScoredBlock, draw: tuple) -> ScoredBlock:
    """Sample a block for a boosting round, dropping its fields and scores because `sum_nodes` does not read them."""
    block, scores, _ = scored
    return (), np.empty(0), _build_samples(Block(*block), scores, RoundSampling(*draw))


def sum_nodes(
    partition: Iterable[ScoredBlock],
    bins: tuple,
    level: int,
    splits: np.ndarray,
    slots: np.ndarray,
) -> Iterator[PartialHistogram]:
    """Aggregate a partition into one partial histogram. `slots` maps each node to its histogram index, or -1 to skip it."""
    bins = Bins(*bins)
    active_trees = (slots >= 0).any(axis=2)
    bin_masks = {}
    sums = np.zeros((slots.max() + 1, len(bins.feature) + 1), complex)
    packed = np.zeros((len(sums), sums.shape[1] + 1), np.int64)
    n_packed = 0
    for sample in (
        BlockSample(*fields) for _, _, samples in partition for fields in samples
    ):
        block, (model_idx, classes) = Block(*sample.block), np.nonzero(
            active_trees[sample.models]
        )
        if not (len(model_idx) and len(block.label)):
            continue
        if n_packed + len(block.label) > _MAX_PACKED_ROWS:
            _flush_packed_sums(packed, sums)
            n_packed = 0
        n_packed += len(block.label)
        trees = np.take(sample.models, model_idx), classes
        bin_masks.update(dict.fromkeys(sample.models, sample.bins))
        # An unpickled array has a copy of its dtype, which makes `np.add.at` many times slower than NumPy's built-in one.
        derivatives = [
            sample.derivatives[tree].view(np.int64)
            for tree in zip(model_idx, classes, strict=True)
        ]
        if level:
            _accumulate_node_histograms(
                packed,
                sample,
                slots[trees],
                _route_rows(block, bins, splits[trees], level),
                derivatives,
            )
        else:
            _accumulate_root_histograms(
                packed, block, sample.bins, classes, slots[trees][:, 0], derivatives
            )
    _flush_packed_sums(packed, sums)
    for model, bin_mask in bin_masks.items():
        classes, nodes = np.nonzero(slots[model] >= 0)
        sums[slots[model, classes, nodes]] *= bin_mask[classes]
    yield _to_sparse(sums)


def merge_partials(
    partials: Iterable[PartialHistogram], shape: tuple[int, int]
) -> Iterator[PartialHistogram]:
    """Merge partial histograms into a single partial histogram."""
    yield _to_sparse(_to_dense(partials, shape))


def merge_partial_histograms(
    partials: Iterable[PartialHistogram], shape: tuple[int, int]
) -> np.ndarray:
    """Sum partial histograms into dense histograms and undo the fixed-point scaling."""
    sums = _to_dense(partials, shape)
    sums *= 1 / _FIXED_POINT_SCALE
    return sums


def _build_samples(
    block: Block, scores: np.ndarray, draw: RoundSampling
) -> list[tuple]:
    row_mask = _hash_uniform(block.seed, draw.row_salt) < draw.row_share
    sampled_block = _select_rows(block, row_mask)
    row_bins = _bins_by_row(sampled_block)
    samples = []
    for models, bins in draw.views:
        derivatives = [
            _packed_gradients_and_hessians(
                scores[model].compress(row_mask, axis=1), sampled_block.label
            )
            for model in models
        ]
        view_block, view_row_bins = _filter_bins(
            sampled_block, row_bins, bins.any(axis=0)
        )
        samples.append(
            (
                models,
                bins,
                tuple(view_block),
                np.array(derivatives),
                *_build_strips(view_block, view_row_bins),
            )
        )
    return samples


def _accumulate_root_histograms(
    packed: np.ndarray,
    block: Block,
    bins: np.ndarray,
    classes: np.ndarray,
    slots: np.ndarray,
    derivatives: list,
) -> None:
    """Sum each bin's contiguous entries, as the root contains every row. `bins` is a mask indexed by [class, bin]."""
    all_rows = block.rows.astype(np.intp)
    bin_sizes = np.diff(block.starts)
    for k in np.unique(classes):
        trees = np.flatnonzero(classes == k)
        rows = all_rows
        bin_idx = np.flatnonzero(bin_sizes)
        # For a single tree, filtering out the masked bins' entries costs more than summing them.
        if len(trees) > 1:
            rows = rows[np.repeat(bins[k], bin_sizes)]
            bin_idx = bin_idx[bins[k, bin_idx]]
        offsets = np.cumsum(bin_sizes[bin_idx]) - bin_sizes[bin_idx]
        for tree in trees:
            packed[slots[tree]][bin_idx] += np.add.reduceat(
                _take_unchecked(derivatives[tree], rows), offsets
            )


def _accumulate_node_histograms(
    packed: np.ndarray,
    sample: BlockSample,
    slots: np.ndarray,
    node_ids: np.ndarray,
    derivatives: list,
) -> None:
    """Add each row to the histogram of its node in `node_ids` [tree, row], skipping nodes without a slot."""
    row_of_strip = np.repeat(np.arange(len(sample.n_strips)), sample.n_strips)
    has_slot = np.zeros(node_ids.shape, bool)
    for tree, node in np.argwhere(slots >= 0).tolist():
        has_slot[tree] |= node_ids[tree] == node
    for tree, offsets in enumerate(slots * np.intp(packed.shape[1])):
        strip_idx = np.flatnonzero(_take_unchecked(has_slot[tree], row_of_strip))
        rows = _take_unchecked(row_of_strip, strip_idx)
        base_offsets = _take_unchecked(offsets, _take_unchecked(node_ids[tree], rows))
        increments = _take_unchecked(derivatives[tree], rows)
        for bins in sample.strips.take(strip_idx, axis=0).T:
            np.add.at(packed.reshape(-1), base_offsets + bins, increments)


def _bins_by_row(block: Block) -> np.ndarray:
    """Return the bin index of each entry in the block, in row-major order."""
    padding_bin = len(block.starts) - 1
    bin_of_entry = np.repeat(
        np.arange(padding_bin, dtype=np.min_scalar_type(padding_bin)),
        np.diff(block.starts),
    )
    return _take_unchecked(bin_of_entry, np.argsort(block.rows, kind="stable"))


def _filter_bins(
    block: Block, row_bins: np.ndarray, bin_mask: np.ndarray
) -> tuple[Block, np.ndarray]:
    """Filter the block and its `_bins_by_row` result to the entries of the bins selected by `bin_mask`."""
    if bin_mask.all():
        return block, row_bins
    bin_sizes = np.diff(block.starts)
    rows = block.rows[np.repeat(bin_mask, bin_sizes)]
    starts = np.append(0, np.cumsum(bin_sizes * bin_mask))
    return (
        block._replace(rows=rows, starts=starts),
        row_bins[_take_unchecked(bin_mask, row_bins)],
    )


def _build_strips(block: Block, row_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the `strips` and `n_strips` of a `BlockSample` for all of the block's rows from its `_bins_by_row` result."""
    padding_bin = len(block.starts) - 1
    n_entries = np.bincount(block.rows, minlength=len(block.label))
    n_strips = -(-n_entries // _BINS_PER_STRIP)
    run_lengths = np.column_stack(
        [n_entries, n_strips * _BINS_PER_STRIP - n_entries]
    ).ravel()
    is_entry = np.repeat(np.tile([True, False], len(n_entries)), run_lengths)
    strips = np.full(len(is_entry), padding_bin, row_bins.dtype)
    strips[is_entry] = row_bins
    return strips.reshape(-1, _BINS_PER_STRIP), n_strips.astype(row_bins.dtype)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. NumPy is faster when it need not raise on invalid indices."""
    return values.take(indices, mode="wrap")


def _flush_packed_sums(packed: np.ndarray, sums: np.ndarray) -> None:
    """Add the packed sums to the complex `sums`, excluding the padding bin, then reset `packed` to zero."""
    sums.real += packed[:, :-1] >> _HESSIAN_BITS
    packed &= 2**_HESSIAN_BITS - 1
    sums.imag += packed[:, :-1]
    packed[:] = 0


def _packed_gradients_and_hessians(scores: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Return the packed gradient and Hessian (doubled, as a safe upper bound) of the softmax loss per class and row."""
    probability = softmax(scores)
    hessian = np.rint(probability * (1 - probability) * (2 * _FIXED_POINT_SCALE))
    gradient = np.rint(
        (probability - (label == np.arange(len(scores), dtype=label.dtype)[:, None]))
        * _FIXED_POINT_SCALE
    )
    return (gradient * 2.0**_HESSIAN_BITS + hessian).astype(np.int64)


def _select_rows(block: Block, row_mask: np.ndarray) -> Block:
    entry_idx = np.flatnonzero(row_mask.take(block.rows))
    rows = (
        (np.cumsum(row_mask) - 1)
        .astype(block.rows.dtype)
        .take(block.rows.take(entry_idx))
    )
    return Block(
        block.seed[row_mask],
        block.label[row_mask],
        rows,
        np.searchsorted(entry_idx, block.starts),
    )


def _route_rows(block: Block, bins: Bins, splits: np.ndarray, depth: int) -> np.ndarray:
    """Return the node [tree, row] reached after `depth` levels. `splits` [tree, node] holds each split's bin index."""
    splits = splits[:, : 2**depth - 1]
    unique_splits, split_idx_of_node = np.unique(splits, return_inverse=True)
    goes_right = np.zeros((len(unique_splits), len(block.label)), bool)
    prev_bin_range = range(0)
    for i in np.flatnonzero(unique_splits != NO_SPLIT)[::-1].tolist():
        split = unique_splits[i]
        right_mask = goes_right[i]
        first = bins.first[split]
        end = bins.end[split]
        zero_goes_right = bins.threshold[split] < 0
        if zero_goes_right:
            right_mask[:] = True
        elif end == prev_bin_range.stop:
            # Reuse the previous mask: rows above the feature's next higher threshold are also above this one.
            right_mask[:], end = goes_right[i + 1], prev_bin_range.start
        right_mask[
            block.rows[block.starts[first] : block.starts[end]].astype(np.intp)
        ] = not zero_goes_right
        prev_bin_range = range(first, bins.end[split])
    return traverse_trees(goes_right, split_idx_of_node.reshape(splits.shape), depth)


def _hash_uniform(seed: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return a value in [0, 1) per row that depends only on its hashed id and the salt (multiply-shift hashing)."""
    return (seed.view(np.uint64) * (salt | np.uint64(1)) >> np.uint64(32)) / 2.0**32


def _to_sparse(sums: np.ndarray) -> PartialHistogram:
    nonzero_mask = sums.astype(bool)
    values = sums.take(np.flatnonzero(nonzero_mask)).view(float)
    fits_int32 = np.abs(values).max(initial=0) <= np.iinfo(np.int32).max
    return np.packbits(nonzero_mask), values.astype(np.int32) if fits_int32 else values


def _to_dense(
    partials: Iterable[PartialHistogram], shape: tuple[int, int]
) -> np.ndarray:
    sums = np.zeros(shape, complex)
    for bitmap, values in partials:
        indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        np.add.at(sums.reshape(-1), indices, values.astype(float).view(complex))
    return sums
