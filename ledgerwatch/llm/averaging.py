"""Parameter averaging for network replicas trained on separate shards of a corpus.

Each shard emits blocks of sparse deltas for the weight rows it updated. Blocks are summed in shard
order by a tree reduction with bounded fan-in, so the result is the same on any cluster. Each row's
delta is averaged over only the shards that updated it, so updates for rare words are not diluted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.window_network import WindowNetwork

# Each row packed in `changes` holds the weight deltas, the `squares` delta and the shard count.
DELTA_SCHEMA = "name string, block long, shard long, rows binary, changes binary"
FAN_IN = 256

_BLOCK_ROWS = 1024


def compute_weight_deltas(
    shard: int, base: WindowNetwork, trained: WindowNetwork
) -> Iterator[dict]:
    """Yield `DELTA_SCHEMA` records for a replica trained on one shard."""
    for name, weights in trained.weights.items():
        deltas = (
            weights - base.weights[name],
            trained.squares[name] - base.squares[name],
        )
        changes = np.column_stack([*deltas, deltas[0].any(axis=1)])
        for start in range(0, len(changes), _BLOCK_ROWS):
            if (block := changes[start : start + _BLOCK_ROWS])[:, -1].any():
                yield {
                    "name": name,
                    "block": start,
                    "shard": shard,
                    **_pack_deltas(block),
                }


def apply_averaged_deltas(
    network: WindowNetwork, changes: DataFrame, shards: int
) -> WindowNetwork:
    """Return a copy of the network with the averaged deltas applied.

    `changes` must follow `DELTA_SCHEMA`, with shard ids from 0 to `shards - 1`.
    """
    while shards > 1:
        keyed_df = changes.withColumn("parent", F.expr(f"shard div {FAN_IN}"))
        changes = keyed_df.groupBy("name", "block", "parent").applyInArrow(
            _sum_blocks, DELTA_SCHEMA
        )
        shards = -(-shards // FAN_IN)
    network = network.copy()
    for block in changes.toArrow().to_pylist():
        row_indices, sums = _unpack_deltas(block)
        means = sums[:, :-1] / sums[:, -1:]
        network.weights[block["name"]][block["block"] + row_indices] += means[:, :-1]
        network.squares[block["name"]][block["block"] + row_indices] += means[:, -1]
    return network


def _sum_blocks(blocks):
    total = None
    for block in blocks.sort_by("shard").to_pylist():
        row_indices, changes = _unpack_deltas(block)
        total = np.zeros((_BLOCK_ROWS, changes.shape[1])) if total is None else total
        total[row_indices] += changes
    block_key = {
        "name": block["name"],
        "block": block["block"],
        "shard": block["parent"],
    }
    return pa.Table.from_pylist([block_key | _pack_deltas(total)])


def _pack_deltas(changes: np.ndarray) -> dict[str, bytes]:
    row_indices = np.flatnonzero(changes[:, -1]).astype(np.int32)
    return {
        "rows": row_indices.tobytes(),
        "changes": changes[row_indices].astype(np.float32).tobytes(),
    }


def _unpack_deltas(block: dict) -> tuple[np.ndarray, np.ndarray]:
    row_indices = np.frombuffer(block["rows"], np.int32)
    return row_indices, np.frombuffer(block["changes"], np.float32).reshape(
        len(row_indices), -1
    )
