"""Executor-side caching of training data for iterative model fitting."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tripcast.session import ensure_checkpoint_dir

MAX_BLOCK_ROWS = 2**15

# Blocks are already bytes. A serialised storage level would compress them and decompress them on every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def cached_blocks(rows: DataFrame, pack: Callable[[pa.RecordBatch], tuple]) -> RDD:
    """Pack each Arrow batch of `rows` into NumPy blocks, cached and checkpointed to survive executor loss.

    This is the only use of RDDs, for the same reason as in MLlib: training makes hundreds of short passes, and each
    would otherwise repeat query planning and row conversion. Batches over `MAX_BLOCK_ROWS` are split into several blocks.
    """

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MAX_BLOCK_ROWS):
                yield pa.record_batch(
                    {"block": [pickle.dumps(pack(batch.slice(start, MAX_BLOCK_ROWS)))]}
                )

    ensure_checkpoint_dir(rows.sparkSession)
    blocks = rows.mapInArrow(serialise, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    blocks.persist(BLOCK_STORAGE_LEVEL).checkpoint()
    return blocks


def preserialise(func: Callable) -> Callable:
    """Pickle a function once for reuse, since serialising it and its dependencies takes longer than a short pass."""
    serialised = cloudpickle.dumps(func)
    return lambda *args, **kwargs: pickle.loads(serialised)(*args, **kwargs)
