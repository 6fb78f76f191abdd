"""Batched shuffle that groups occurrences by seed, for inputs with nearly one seed per word."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    find_run_offsets,
)

Columns = Mapping[str, np.ndarray]

_BUFFER_BYTES = 6 << 20


class RepeatedSeeds:
    """Occurrences of duplicate seeds, grouped by seed. ``bounds`` holds the group offsets."""

    def __init__(self, columns: Columns):
        order = np.argsort(columns["seed"])
        sizes = np.diff(find_run_offsets(columns["seed"].take(order)))
        order, self.sizes = order[(sizes > 1).repeat(sizes)], sizes[sizes > 1]
        self.bounds = sizes_to_offsets(self.sizes)
        self._columns = {name: values.take(order) for name, values in columns.items()}

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def of_seed(self, reduce_fn: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by seed and return the group's result for each occurrence."""
        return reduce_fn.reduceat(values, self.bounds[:-1]).repeat(self.sizes)


def _buffer_parts(parts: Iterator[Columns]) -> Iterator[list[Columns]]:
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += sum(values.nbytes for values in part.values())
        if buffered_bytes >= _BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield buffer


def _pack_by_shard(
    buffer: list[Columns], dtypes: Mapping[str, str], num_shards: int
) -> pa.RecordBatch:
    """Serialize to one row per shard, keeping a working copy of only one column at a time."""

    def concat_column(name: str) -> np.ndarray:
        return np.concatenate(
            [part[name] for part in buffer], dtype=dtypes[name], casting="unsafe"
        )

    shard_ids = (concat_column("seed") % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = find_run_offsets(shard_ids := shard_ids[order])
    packed_columns = {
        name: to_binary_array(concat_column(name).take(order), offsets)
        for name in dtypes
    }
    return pa.record_batch(
        {"shard": shard_ids[offsets[:-1]].astype(np.int64), **packed_columns}
    )


def gather_repeats(
    df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Iterator[Columns]],
    dtypes: Mapping[str, str],
    num_shards: int,
    process_fn: Callable[[RepeatedSeeds], pa.Table],
    schema: str,
) -> DataFrame:
    """Extract seed occurrences with ``extract_fn`` and apply ``process_fn`` to each shard's repeats.

    ``dtypes`` maps occurrence columns to NumPy dtypes and must include ``seed``. Occurrences are
    shuffled as columnar binary blocks, which compress well, rather than as individual rows.
    """

    def pack_batches(batches):
        for buffer in _buffer_parts(
            part for batch in filter(len, batches) for part in extract_fn(batch)
        ):
            yield _pack_by_shard(buffer, dtypes, num_shards)

    def process_shard(blocks: pa.Table) -> pa.Table:
        return process_fn(
            RepeatedSeeds(
                {x: flatten_bytes(blocks[x])[0].view(dtypes[x]) for x in dtypes}
            )
        )

    block_schema = ", ".join(["shard long", *(f"`{name}` binary" for name in dtypes)])
    return (
        df.mapInArrow(pack_batches, block_schema)
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )
