"""Compute the prefix trie nodes for one shard of sorted conversations from a padded matrix of turn ids.

Each row is a chunk of one conversation. Column 0 represents all preceding turns, and the other columns hold the chunk's
turns. A row starts new nodes from the first column that differs from the previous row. Its contribution to each node on
its path depends only on that comparison, so node statistics are additive, including across shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import lengths_to_offsets

# Number of 64-bit hashes in a turn id. A node's key is the XOR of the turn ids on its path.
HASH_LANES = 2

# A fork is a conversation that diverges from the previous one in sort order, which adds a leaf.
SUM_COLUMNS = ("n_children", "n_forks", "saved_tokens")

CARRYOVER_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "offset", *SUM_COLUMNS), pa.int64())
)
NODES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("conv_id", "depth", "parent_conv_id", "n_convs", *SUM_COLUMNS), pa.int64()
        ),
        "key": pa.binary(),
        "parent_key": pa.binary(),
        "ending": pa.list_(pa.int64()),
    }
)

_PADDING = np.iinfo(np.int64).min


class _ShardMatrices:
    """A shard's sorted rows as padded matrices.

    The overlap row (``guest``), copied from the end of the previous shard, is used only for the first comparison.
    """

    def __init__(self, shard: pa.Table) -> None:
        path, chars = (shard[name].combine_chunks() for name in ("path", "chars"))
        lengths = chars.value_lengths().to_numpy()
        filled = np.arange(lengths.max() + 1) <= lengths[:, None]
        ids = np.full((*filled.shape, HASH_LANES), _PADDING)
        sizes = np.zeros(filled.shape, np.int64)
        ids[filled] = path.flatten().to_numpy().reshape(-1, HASH_LANES)
        sizes[:, 1:][filled[:, 1:]] = chars.flatten().to_numpy()

        order = np.lexsort(
            [shard["conv_id"].to_numpy(), *ids.reshape(len(ids), -1).T[::-1]]
        )
        ids = ids[order]
        sizes = sizes[order]
        filled = filled[order]
        changed = np.ones_like(filled)
        changed[1:] = np.logical_or.accumulate(
            (ids[1:] != ids[:-1]).any(axis=2), axis=1
        )
        shared = filled & ~changed
        sums = {
            "n_children": np.pad((filled & changed)[:, 1:], [(0, 0), (0, 1)]),
            "n_forks": shared
            & (changed & np.roll(filled, 1, axis=0)).any(axis=1, keepdims=True),
            "saved_tokens": (sizes * shared)[:, ::-1].cumsum(axis=1)[:, ::-1],
        }
        is_owned = ~shard["guest"].to_numpy()[order]
        self.rows = shard.drop_columns(["path", "chars"]).take(order[is_owned])
        self.ids = ids[is_owned]
        self.filled = filled[is_owned]
        self.changed = changed[is_owned]
        self.sums = {
            name: values[is_owned].astype(np.int64) for name, values in sums.items()
        }

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()


def handed_up(shard: pa.Table) -> pa.Table:
    """Return each row's carryover: its contribution to the node where the conversation's previous chunk ends."""
    matrices = _ShardMatrices(shard)
    totals = (matrices.sums[name][:, 0] for name in SUM_COLUMNS)
    return pa.table(
        [matrices.column("conv_id"), matrices.column("offset"), *totals],
        schema=CARRYOVER_SCHEMA,
    )


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Compute a shard's trie nodes, including the ``later_*`` totals carried over from subsequent chunks.

    ``key`` is set only for nodes that other shards may share or reference, and ``parent_key`` only for their children.
    """
    matrices = _ShardMatrices(shard)
    n_rows, n_cols = matrices.filled.shape
    if not n_rows:
        return NODES_SCHEMA.empty_table()
    conv_ids, offsets, has_next = map(matrices.column, ("conv_id", "offset", "goes_on"))
    last_cells = (matrices.filled.sum(axis=1) - 1) * n_rows + np.arange(n_rows)

    # Each node's cells are contiguous in column-major order, so one reduceat covers all depths.
    matrices.changed[0] = True
    is_start = matrices.changed.T.ravel()
    starts = np.flatnonzero(is_start)
    cell_to_node = is_start.cumsum() - 1
    columns, first_rows = np.divmod(starts, n_rows)
    n_convs = np.diff(starts, append=n_rows * n_cols)
    min_conv_ids = np.minimum.reduceat(np.tile(conv_ids, n_cols), starts)
    contributions = {name: values.T.ravel() for name, values in matrices.sums.items()}
    contributions["n_children"][last_cells] += matrices.column("later_n_children")
    for name in ("n_forks", "saved_tokens"):
        contributions[name] += np.tile(matrices.column(f"later_{name}"), n_cols)

    parents = cell_to_node[np.maximum(starts - n_rows, 0)]
    is_carryover = (columns == 0) & (offsets[first_rows] > 0)
    is_shared = (first_rows == 0) | (first_rows + n_convs == n_rows) | is_carryover
    is_shared[cell_to_node[last_cells[has_next]]] = True
    keys = np.full(len(starts), None)
    keys[is_shared] = list(
        map(
            bytes,
            np.bitwise_xor.accumulate(matrices.ids, axis=1)[first_rows, columns][
                is_shared
            ],
        )
    )
    end_nodes = cell_to_node[last_cells[~has_next]]
    node_arrays = [
        min_conv_ids,
        offsets[first_rows] + columns,
        pa.array(min_conv_ids[parents], mask=columns == 0),
        n_convs,
        *(np.add.reduceat(contributions[name], starts) for name in SUM_COLUMNS),
        keys,
        np.where(columns == 0, None, keys[parents]),
        pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(end_nodes, minlength=len(starts))),
            conv_ids[~has_next][np.argsort(end_nodes, kind="stable")],
        ),
    ]
    return pa.table(node_arrays, schema=NODES_SCHEMA).filter(
        matrices.filled[first_rows, columns] & ~is_carryover
    )
