"""Iterative message passing over a fixed set of edges, implemented as block-sparse matrix-vector multiplication.

Each partition holds one block of vertices, whose state is kept in partition-local arrays. The edges between two blocks
are grouped into *bundles* that share an endpoint. A step shuffles one value per bundle with an active source, without
a key, and cleans up its shuffle files on completion. A high-degree vertex has one bundle per block, regardless of its
degree.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from doiweave.graph.routes import get_num_partitions
from doiweave.scratch import materialize, get_checkpoint_dir

# One block's arrays, aligned on their last axis with the sorted ``vertex`` ids. Only ``active`` vertices send messages.
State = dict[str, np.ndarray]

_STEPS_PER_CHECKPOINT = 16
_ROWS_PER_BATCH = 50_000


def _compress_array(values: np.ndarray) -> tuple:
    """Compress an array losslessly. Bytes are grouped by significance first, since most byte planes barely vary."""
    byte_planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    return (
        values.dtype,
        values.shape,
        pa.compress(byte_planes.tobytes(), "zstd", asbytes=True),
    )


def _decompress_array(dtype: np.dtype, shape: tuple, data: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data, math.prod(shape) * dtype.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(dtype.itemsize, -1).T.copy().view(dtype).reshape(shape)


def _shuffle_to_blocks(
    df: DataFrame,
    group_expr: str,
    n_blocks: int,
    to_pairs: Callable[[pa.Table], Iterable[tuple]],
) -> RDD:
    """Convert each group of rows to (block id, value) pairs with ``to_pairs``, and partition them by block id."""

    def serialize_pairs(table: pa.Table) -> pa.Table:
        return pa.table({"pair": [pickle.dumps(pair) for pair in to_pairs(table)]})

    pairs = (
        df.withColumn("part", expr(group_expr))
        .groupBy("part")
        .applyInArrow(serialize_pairs, "pair BINARY")
    )
    return pairs.rdd.map(lambda row: pickle.loads(row.pair)).partitionBy(n_blocks)


def _map_blocks(func: Callable[..., Iterable], *rdds: RDD, stays: bool = True) -> RDD:
    """Call ``func`` with each block's records from all ``rdds``. They are co-partitioned, so there is no shuffle."""
    return (
        rdds[0]
        .context.union(rdds)
        .mapPartitions(lambda records: func(*records), preservesPartitioning=stays)
    )


def _bundle_edges(n_blocks: int, edges: pa.Table) -> Iterator[tuple]:
    """Bundle the edges between two blocks by their higher-degree endpoint, and emit each block's bundle members."""
    endpoints = {
        side: edges[side].to_numpy().astype(np.int64) for side in ("src", "dst")
    }
    (_, src, out_degree), (_, dst, in_degree) = (
        np.unique(ids, return_inverse=True, return_counts=True)
        for ids in endpoints.values()
    )
    edge_keys = np.where(
        out_degree[src] > in_degree[dst],
        src * len(edges) + dst,
        ~dst * len(edges) + src,
    )
    edge_keys, order = np.unique(edge_keys, return_index=True)
    bundle_keys = edge_keys // len(edges)
    is_bundle_start = np.r_[True, bundle_keys[1:] != bundle_keys[:-1]]
    for side, other_side, is_unshared in (
        ("src", "dst", bundle_keys < 0),
        ("dst", "src", bundle_keys >= 0),
    ):
        members = (endpoints[side][order] // n_blocks * 2 + is_bundle_start)[
            is_bundle_start | is_unshared
        ]
        yield int(endpoints[side][0] % n_blocks), (
            side,
            int(endpoints[other_side][0] % n_blocks),
            _compress_array(members),
        )


def _build_block_layout(
    n_blocks: int, number: int, halves: Iterable[tuple]
) -> Iterator[dict]:
    """Build a block's layout: its vertices and, per edge side and peer block, its bundle members and start flags."""
    members = {
        (side, peer_id): _decompress_array(*compressed)
        for _, (side, peer_id, compressed) in halves
    }
    local_ids = np.sort(np.concatenate([np.empty(0, np.int64), *members.values()]) >> 1)
    local_ids = np.delete(local_ids, np.flatnonzero(local_ids[1:] == local_ids[:-1]))
    block = {
        "number": number,
        "vertex": local_ids * n_blocks + number,
        "src": {},
        "dst": {},
    }
    for (side, peer_id), encoded in members.items():
        block[side][peer_id] = np.searchsorted(local_ids, encoded >> 1).astype(
            np.int32
        ), (encoded & 1).astype(bool)
    yield block


def _aggregate_messages(
    members: np.ndarray,
    is_bundle_start: np.ndarray,
    active: np.ndarray,
    values: np.ndarray,
    combine: np.ufunc,
):
    """Return a mask of the bundles that have an active member, and the combined value of each one's active members."""
    active_indices = np.flatnonzero(active[members])
    bundle_ids = np.cumsum(is_bundle_start, dtype=np.int32)[active_indices] - 1
    bundle_mask = np.zeros(np.count_nonzero(is_bundle_start), bool)
    bundle_mask[bundle_ids] = True
    senders = members[active_indices].astype(np.intp)
    offsets = np.flatnonzero(np.diff(bundle_ids, prepend=-1))
    return bundle_mask, np.stack(
        [
            combine.reduceat(row[senders], offsets, dtype=row.dtype)
            for row in np.atleast_2d(values)
        ]
    )


def _scatter_messages(
    members: np.ndarray,
    is_bundle_start: np.ndarray,
    message: tuple,
    received: np.ndarray,
    combine: np.ufunc,
) -> None:
    bundle_mask, values = message
    bundle_ids = np.cumsum(is_bundle_start) - 1
    member_indices = np.flatnonzero(bundle_mask[bundle_ids])
    receivers = members[member_indices].astype(np.intp)
    value_indices = np.cumsum(bundle_mask)[bundle_ids[member_indices]] - 1
    for acc, row in zip(np.atleast_2d(received), values):
        combine.at(acc, receivers, row[value_indices])


class IterationState:
    """The per-block ``states`` of an iterative computation, cached at every step and checkpointed periodically."""

    def __init__(self, layout: RDD, states: RDD) -> None:
        self.states = states
        self._layout = layout
        self._n_steps = 0

    def step(
        self,
        send: Callable[[State], np.ndarray],
        receive: Callable[[State, np.ndarray], State],
        *,
        backwards: bool = False,
        combine: np.ufunc = np.add,
        total: str = "active",
    ):
        """Run one superstep: propagate the values from ``send`` along the edges and update the state with ``receive``.

        If ``combine`` has no identity element, as with the minimum, the vertex's own value is included. Returns the
        sum of the array named ``total`` over all vertices.
        """
        source, target = ("dst", "src") if backwards else ("src", "dst")

        def build_messages(block: dict, state: State) -> Iterator[tuple]:
            values = send(state)
            for peer_id in block[source].keys() - {block["number"]}:
                bundle_mask, combined = _aggregate_messages(
                    *block[source][peer_id], state["active"], values, combine
                )
                if combined.size:
                    yield peer_id, (
                        block["number"],
                        _compress_array(np.packbits(bundle_mask)),
                        _compress_array(combined),
                    )

        def update_state(
            block: dict, state: State, *messages: tuple
        ) -> Iterator[State]:
            values, block_id = send(state), block["number"]
            shape = (*values.shape[:-1], len(state["vertex"]))
            received = (
                values.copy()
                if combine.identity is None
                else np.full(shape, combine.identity, values.dtype)
            )
            if block_id in block[source]:
                message = _aggregate_messages(
                    *block[source][block_id], state["active"], values, combine
                )
                _scatter_messages(*block[target][block_id], message, received, combine)
            # Sort the messages so that floating-point sums are deterministic across task retries.
            for _, (peer_id, bundle_mask, combined) in sorted(messages):
                message = np.unpackbits(_decompress_array(*bundle_mask)).view(
                    bool
                ), _decompress_array(*combined)
                _scatter_messages(*block[target][peer_id], message, received, combine)
            yield state | receive(state, received)

        return self._advance(
            _map_blocks(
                update_state,
                self._layout,
                self.states,
                self._sent(build_messages, self._layout),
            ),
            total,
        )

    def count_edges(
        self, receive: Callable[[State, np.ndarray], State], *, backwards: bool = False
    ) -> int:
        """Run a :meth:`step` in which each vertex receives its number of edges from active vertices."""
        return self.step(
            lambda state: np.ones_like(state["vertex"]), receive, backwards=backwards
        )

    def look_up(
        self,
        name: str,
        get_targets: Callable[[State], np.ndarray],
        receive: Callable[[State, np.ndarray], State],
    ) -> int:
        """Like :meth:`step`, but each vertex receives the value ``name`` of the vertex selected by ``get_targets``."""
        n_blocks = self._layout.getNumPartitions()

        def build_requests(state: State) -> Iterator[tuple]:
            target_ids = np.unique(get_targets(state))
            target_blocks = target_ids % n_blocks
            for peer_id in np.unique(target_blocks):
                yield int(peer_id), (
                    int(state["vertex"][0] % n_blocks),
                    _compress_array(target_ids[target_blocks == peer_id]),
                )

        def build_responses(*records) -> Iterator[tuple]:
            *requests, state = records
            for block_id, (peer_id, target_ids) in requests:
                yield peer_id, (
                    block_id,
                    _compress_array(
                        state[name][
                            np.searchsorted(
                                state["vertex"], _decompress_array(*target_ids)
                            )
                        ]
                    ),
                )

        def update_state(state: State, *responses: tuple) -> Iterator[State]:
            target_ids, inverse = np.unique(get_targets(state), return_inverse=True)
            target_blocks = target_ids % n_blocks
            target_values = np.empty(len(target_ids), state[name].dtype)
            for _, (peer_id, values) in responses:
                target_values[target_blocks == peer_id] = _decompress_array(*values)
            yield state | receive(state, target_values[inverse])

        return self._advance(
            _map_blocks(
                update_state,
                self.states,
                self._sent(build_responses, self._sent(build_requests)),
            ),
            "active",
        )

    def _sent(self, build_messages: Callable[..., Iterable[tuple]], *rdds: RDD) -> RDD:
        return _map_blocks(build_messages, *rdds, self.states, stays=False).partitionBy(
            self._layout.getNumPartitions()
        )

    def _advance(self, states: RDD, total: str):
        previous_states, self.states = self.states, states.persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._n_steps += 1
        if self._n_steps % _STEPS_PER_CHECKPOINT == 0:
            states.checkpoint()
        try:
            return states.map(lambda state: state[total].sum(axis=-1)).sum()
        finally:
            states.cleanShuffleDependencies()
            previous_states.unpersist()


@dataclass(frozen=True)
class BlockPartitionedGraph:
    """The graph defined by an edge list, with its vertices partitioned into blocks and its edges bundled and cached."""

    _spark: SparkSession
    _layout: RDD
    _cached: ExitStack

    def flow(
        self,
        init_state: Callable[[State], State] = dict,
        given: DataFrame | None = None,
    ) -> IterationState:
        """Start an iterative computation with all vertices active, adding the arrays returned by ``init_state``.

        ``init_state`` also receives the numeric columns of ``given``, which must have one row for every ``vertex``.
        """

        def compress_columns(table: pa.Table) -> Iterator[tuple]:
            sorted_table = table.drop_columns("part").sort_by("vertex")
            yield table["part"][0].as_py(), {
                name: _compress_array(sorted_table[name].to_numpy())
                for name in sorted_table.column_names
            }

        def build_initial_state(block: dict, *records: tuple) -> Iterator[State]:
            columns = {
                name: _decompress_array(*compressed)
                for _, table in records
                for name, compressed in table.items()
            }
            columns = columns or dict.fromkeys(column_names, block["vertex"])
            indices = np.searchsorted(columns["vertex"], block["vertex"])
            state = {name: values[indices] for name, values in columns.items()} | {
                "active": np.ones(len(indices), bool)
            }
            yield state | init_state(state)

        column_names, rdds, n_blocks = (
            ["vertex"],
            [self._layout],
            self._layout.getNumPartitions(),
        )
        if given is not None:
            column_names, rdds = given.columns, [
                *rdds,
                _shuffle_to_blocks(
                    given, f"pmod(vertex, {n_blocks})", n_blocks, compress_columns
                ),
            ]
        iteration = IterationState(
            self._layout,
            _map_blocks(build_initial_state, *rdds).persist(
                StorageLevel.MEMORY_AND_DISK
            ),
        )
        self._cached.callback(lambda: iteration.states.unpersist())
        return iteration

    def store(
        self,
        schema: str,
        build_columns: Callable[..., State],
        *iterations: IterationState,
    ) -> DataFrame:
        """Materialize a table of ``vertex`` and the columns that ``build_columns`` derives from the iteration states."""

        def serialize_chunks(*states: State) -> Iterator[tuple]:
            arrays = {"vertex": states[0]["vertex"], **build_columns(*states)}
            for offset in range(0, len(arrays["vertex"]), _ROWS_PER_BATCH):
                yield (
                    pickle.dumps(
                        {
                            name: values[offset : offset + _ROWS_PER_BATCH]
                            for name, values in arrays.items()
                        }
                    ),
                )

        def deserialize_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(pickle.loads(chunk.as_py()))
                for batch in batches
                for chunk in batch["piece"]
            )

        chunks = self._spark.createDataFrame(
            _map_blocks(
                serialize_chunks, *(iteration.states for iteration in iterations)
            ),
            "piece BINARY",
        )
        return materialize(
            chunks.mapInArrow(deserialize_chunks, f"vertex BIGINT, {schema}"),
            "vertex-values",
        )


@contextmanager
def blocks_along(edges: DataFrame, n_edges: int) -> Iterator[BlockPartitionedGraph]:
    """Build and cache a block-partitioned graph from roughly ``n_edges`` ``edges``, and unpersist it on exit.

    Duplicate edges count once. The edges should derive from materialized tables, from which partitions are recomputed
    if an executor is lost.
    """
    spark = edges.sparkSession
    get_checkpoint_dir(spark)
    n_blocks = get_num_partitions(spark, n_edges)
    block_pair_expr = f"pmod(src, {n_blocks}) * {n_blocks} + pmod(dst, {n_blocks})"
    bundle_members = _shuffle_to_blocks(
        edges.select("src", "dst"),
        block_pair_expr,
        n_blocks,
        partial(_bundle_edges, n_blocks),
    )
    layout = bundle_members.mapPartitionsWithIndex(
        partial(_build_block_layout, n_blocks), preservesPartitioning=True
    )
    with ExitStack() as exit_stack:
        exit_stack.callback(layout.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        yield BlockPartitionedGraph(spark, layout, exit_stack)
