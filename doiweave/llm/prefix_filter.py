"""Exact similarity join for families of highly similar documents, such as pages generated from one template.

LSH bands cannot separate such documents, so each family is partitioned by its rare shingles. Shingles that occur in
exactly the same documents are merged into one *token*, weighted by their count, and each document's tokens are sorted
rarest first. Two similar documents can skip only a bounded weight before their first common token, their second, and
so on. A *cursor* (see ``_Walkers``) therefore advances from its position in a document to each token within that skip
budget, and cursors stay in the same group only if they selected the same tokens. This is the prefix filter
(Chaudhuri et al., 2006), applied recursively.

Large groups are split across the cluster while that reduces the cost, then split further within each task. Remaining
candidates are pruned by the caller's filter and verified against the full token sets. No text is shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from doiweave.graph.components import find_component_roots
from doiweave.llm.arrays import (
    GOLDEN_RATIO_64,
    list_offsets,
    mix64,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_boundaries,
    segment_sums,
)
from doiweave.llm.frames import store, checkpoint_with_count, checkpoint_with_metrics
from doiweave.llm.tiles import Tiles, assign_blocks, map_tiles
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all

# Takes a record batch and returns a function that filters pairs of its row indices down to plausible matches.
Pruner = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
]

# Cost model for choosing between splitting a group and comparing its pairs. These never affect the result.
_STEPS_PER_PAIR = 4
_PAIRS_PER_SHUFFLED_ROW = 40
_WORTHWHILE_SHARE = 0.75

_IN_MEMORY = 1 << 19
_PAIRS_TO_PRUNE = 1 << 15
_CARRIED = ["doc_id", "component_id", "n_shingles", "weight"]
_WALKERS = ", ".join(
    f"{name} BIGINT"
    for name in [*_CARRIED, "parent", "path", "place", "missed", "n_left"]
)


@dataclass(frozen=True)
class _Walkers:
    """Prefix cursors: row index, group key (``paths``), next token (``places``) and skipped weight (``missed``)."""

    rows: np.ndarray
    paths: np.ndarray
    places: np.ndarray
    missed: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "_Walkers":
        return _Walkers(
            self.rows[index], self.paths[index], self.places[index], self.missed[index]
        )


class _TokenSets:
    """Flattened ``tokens`` and ``weights`` of a record batch. Each set ends with the same zero-weight sentinel."""

    def __init__(self, batch: pa.RecordBatch, threshold: Fraction):
        self._tokens, self._weights = (
            batch[name].flatten().to_numpy() for name in ("tokens", "weights")
        )
        self.offsets, self._before = list_offsets(batch["tokens"]), lengths_to_offsets(
            self._weights
        )
        self.sizes = np.diff(self._before[self.offsets])
        self._threshold = threshold
        paths, positions, skipped = (
            batch[name].to_numpy() for name in ("path", "place", "missed")
        )
        self.walkers = _Walkers(
            np.arange(len(batch)), paths, self.offsets[:-1] + positions, skipped
        )

    def _allowance(
        self, cursors: _Walkers, min_partner_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the weight each cursor can still skip, given a lower bound on the size of the matching set."""
        t = float(self._threshold)
        sizes = self.sizes[cursors.rows]
        min_overlap = np.ceil(
            t / (1 + t) * (sizes + np.maximum(min_partner_sizes, t * sizes)) - 1e-6
        )
        return sizes - min_overlap.astype(np.int64) - cursors.missed

    def may_be_smaller(self, cursors: _Walkers) -> np.ndarray:
        """Flag the *leading* cursors, which can still be the smaller set of a similar pair. Every such pair has one."""
        return self._allowance(cursors, self.sizes[cursors.rows]) >= 0

    def n_left(self, cursors: _Walkers) -> np.ndarray:
        return self.offsets[cursors.rows + 1] - cursors.places

    def n_steps(self, cursors: _Walkers, min_group_sizes: np.ndarray) -> np.ndarray:
        weight_limit = self._before[cursors.places] + self._allowance(
            cursors, min_group_sizes
        )
        return np.clip(
            np.searchsorted(self._before, weight_limit, "right") - cursors.places,
            0,
            self.n_left(cursors),
        )

    def step(self, cursors: _Walkers, n_steps: np.ndarray) -> _Walkers:
        """Expand each cursor into one child for each of its next ``n_steps`` tokens, positioned after that token."""
        parents = cursors[np.repeat(np.arange(len(n_steps)), n_steps)]
        positions = concat_ranges(cursors.places, n_steps)
        paths = mix64(
            parents.paths.view(np.uint64) * GOLDEN_RATIO_64
            + self._tokens[positions].view(np.uint64)
        ).view(np.int64)
        return _Walkers(
            parents.rows,
            paths,
            positions + 1,
            parents.missed + self._before[positions] - self._before[parents.places],
        )

    def similar(self, rows: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return whether the Jaccard similarity of each pair of rows meets the threshold."""
        pair_rows = np.column_stack([rows, other]).ravel()
        lengths = self.offsets[pair_rows + 1] - self.offsets[pair_rows]
        positions = concat_ranges(self.offsets[pair_rows], lengths)
        pair_ids = np.repeat(np.arange(len(pair_rows)) // 2, lengths)
        positions = positions[np.lexsort((self._tokens[positions], pair_ids))]
        is_shared = (np.diff(self._tokens[positions]) == 0) & (np.diff(pair_ids) == 0)
        intersection = np.bincount(
            pair_ids[1:][is_shared], self._weights[positions[1:][is_shared]], len(rows)
        ).astype(np.int64)
        union = self.sizes[rows] + self.sizes[other] - intersection
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )


def _group_by_prefix(
    token_sets: _TokenSets, cursors: _Walkers
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group cursors by prefix, with leading cursors first in each group.

    Returns the sort order, the group boundaries, and per-group counts of leading cursors and of pairs containing one.
    """
    is_leading = token_sets.may_be_smaller(cursors)
    order = np.lexsort((~is_leading, cursors.paths))
    bounds = find_run_boundaries(cursors.paths[order])
    n_leading = segment_sums(is_leading[order], bounds)
    return (
        order,
        bounds,
        n_leading,
        n_leading * (2 * np.diff(bounds) - n_leading - 1) // 2,
    )


def _generate_candidate_pairs(
    token_sets: _TokenSets, cursors: _Walkers
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split groups while that reduces the cost, and yield candidate row pairs from the remaining groups."""
    while len(cursors.rows):
        order, bounds, n_leading, n_pairs = _group_by_prefix(token_sets, cursors)
        cursors, starts, group_ids = (
            cursors[order],
            bounds[:-1],
            np.repeat(np.arange(len(n_pairs)), np.diff(bounds)),
        )
        n_steps = token_sets.n_steps(
            cursors,
            np.minimum.reduceat(token_sets.sizes[cursors.rows], starts)[group_ids],
        )
        can_advance = np.minimum.reduceat(token_sets.n_left(cursors), starts) > 0
        should_split = can_advance & (
            segment_sums(n_steps, bounds) < _STEPS_PER_PAIR * n_pairs
        )
        n_steps *= should_split[group_ids]

        children = token_sets.step(cursors, n_steps)
        parent_ids = np.repeat(group_ids, n_steps)
        child_order, child_bounds, _, n_child_pairs = _group_by_prefix(
            token_sets, children
        )
        n_pairs_after_split = np.bincount(
            parent_ids[child_order[child_bounds[:-1]]], n_child_pairs, len(n_pairs)
        )
        should_split &= n_pairs_after_split < _WORTHWHILE_SHARE * n_pairs
        leaf_tiles = Tiles(
            None,
            starts[~should_split],
            (starts + n_leading)[~should_split],
            starts[~should_split],
            bounds[1:][~should_split],
        )
        yield from (
            (cursors.rows[left], cursors.rows[right])
            for left, right in leaf_tiles.pairs()
        )
        paired_indices = child_order[
            np.repeat(n_child_pairs > 0, np.diff(child_bounds))
        ]
        cursors = children[paired_indices[should_split[parent_ids[paired_indices]]]]


def _generate_cross_tile_pairs(
    token_sets: _TokenSets, tiles: Tiles
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs with one row on each side of a tile, in batches of bounded size."""
    n_rows = tiles.right_ends - tiles.left_starts
    tile_ids = np.repeat(np.arange(len(n_rows)), n_rows)
    cursors = replace(token_sets.walkers, paths=tile_ids)
    for chunk in iter_batch_slices(n_rows**2, _IN_MEMORY):
        for pairs in _generate_candidate_pairs(
            token_sets,
            cursors[tiles.left_starts[chunk][0] : tiles.right_ends[chunk][-1]],
        ):
            left, right = np.divmod(
                np.unique(np.minimum(*pairs) * len(tile_ids) + np.maximum(*pairs)),
                len(tile_ids),
            )
            cross_indices = np.flatnonzero(
                (left < tiles.left_ends[tile_ids[left]])
                & (right >= tiles.right_starts[tile_ids[left]])
            )
            for start in range(0, len(cross_indices), _PAIRS_TO_PRUNE):
                batch_indices = cross_indices[start : start + _PAIRS_TO_PRUNE]
                yield left[batch_indices], right[batch_indices]


def _find_spanning_links(
    tiles: Tiles, threshold: Fraction, pruner: Pruner
) -> pa.RecordBatch:
    token_sets = _TokenSets(tiles.rows, threshold)
    prune = pruner(tiles.rows)
    component_ids, component_indices = np.unique(
        tiles.rows["component_id"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    n_tokens = np.diff(token_sets.offsets)

    def filter_unconnected(
        rows: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_unconnected = (
            roots[component_indices[rows]] != roots[component_indices[other]]
        )
        return rows[is_unconnected], other[is_unconnected]

    for pairs in _generate_cross_tile_pairs(token_sets, tiles):
        left_rows, right_rows = prune(*filter_unconnected(*pairs))
        for chunk in iter_batch_slices(
            n_tokens[left_rows] + n_tokens[right_rows], _IN_MEMORY
        ):
            left, right = filter_unconnected(left_rows[chunk], right_rows[chunk])
            if (is_similar := token_sets.similar(left, right)).any():
                edges = (
                    roots[component_indices[left[is_similar]]],
                    roots[component_indices[right[is_similar]]],
                )
                roots[:] = find_component_roots(len(component_ids), *edges)[roots]
    return pa.record_batch({"src": component_ids, "dst": component_ids[roots]}).filter(
        component_ids != component_ids[roots]
    )


def _advance_prefix_cursors(
    batch: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    token_sets = _TokenSets(batch, threshold)
    children = token_sets.step(
        token_sets.walkers,
        token_sets.n_steps(token_sets.walkers, batch["smallest"].to_numpy()),
    )
    inherited = {name: batch[name].take(children.rows) for name in _CARRIED} | {
        "parent": batch["path"].take(children.rows)
    }
    state = {
        "path": children.paths,
        "place": children.places - token_sets.offsets[children.rows],
        "missed": children.missed,
    }
    return pa.record_batch(
        inherited
        | state
        | {
            "n_left": token_sets.n_left(children),
            "is_leading": token_sets.may_be_smaller(children),
        }
    )


def _build_token_sets(shingles: DataFrame) -> DataFrame:
    """Return the ``tokens`` and ``weights`` of each ``doc_id``, sorted rarest first and ending with the sentinel."""
    shingle_aggs = count("*").alias("n_holders"), bit_xor(xxhash64("doc_id")).alias(
        "token"
    )
    shingle_tokens = lookup_join(
        shingles,
        store(shingles.groupBy("shingle").agg(*shingle_aggs), "shingle-holders"),
        "shingle",
    )
    token_weights = shingle_tokens.groupBy("doc_id", "n_holders", "token").count()
    sorted_tokens = sort_array(
        collect_list(struct("n_holders", "token", "count"))
    ).alias("listed")
    doc_tokens = token_weights.groupBy("doc_id").agg(sorted_tokens)
    return doc_tokens.selectExpr(
        "doc_id",
        "listed.token || array(0L) AS tokens",
        "listed.count || array(0L) AS weights",
    )


def _compute_group_stats(cursors: DataFrame) -> DataFrame:
    """Return statistics and the estimated ``cost`` of each group that contains a candidate pair.

    A pair needs a cursor with ``is_leading`` set and a cursor outside the ``heaviest`` component. Whichever of these
    two subsets has the lower total weight is the active side.
    """
    components = cursors.groupBy("parent", "path", "component_id").agg(
        *map(
            expr,
            [
                "sum(weight) AS weight",
                "sum(IF(is_leading, weight, 0)) AS leading_weight",
            ],
        ),
        *map(
            expr,
            [
                "count(*) AS n_rows",
                "min(n_shingles) AS smallest",
                "min(n_left) AS n_left",
            ],
        ),
    )
    groups = components.groupBy("parent", "path").agg(
        expr("max(struct(weight, component_id)).component_id AS heaviest"),
        expr("sum(weight) AS group_weight"),
        expr("least(sum(weight) - max(weight), sum(leading_weight)) AS active_weight"),
        expr("sum(leading_weight) < sum(weight) - max(weight) AS by_leading"),
        *map(
            expr,
            [
                "sum(n_rows) AS n_rows",
                "min(smallest) AS smallest",
                "min(n_left) > 0 AS may_go_on",
            ],
        ),
    )
    cost = expr(
        f"double(n_rows) * active_weight + {_PAIRS_PER_SHUFFLED_ROW}D * group_weight"
    )
    return groups.filter("active_weight > 0").withColumn("cost", cost)


def _split_large_groups(
    cursors: DataFrame, token_sets: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Split large groups level by level. Returns the cursors of the leaf groups, joined with their group statistics."""
    join_keys = ["parent", "path"]
    advance = partial(_advance_prefix_cursors, threshold=threshold)
    leaf_dfs = []
    groups = _compute_group_stats(cursors)
    is_large = col("may_go_on") & (col("group_weight") > block_weight)
    while True:
        groups, metrics = checkpoint_with_metrics(
            groups, "prefix-groups", n_large=count_if(is_large)
        )
        if not metrics["n_large"]:
            return union_all([*leaf_dfs, lookup_join(cursors, groups, join_keys)])
        large_group_cursors = lookup_join(
            cursors, groups.filter(is_large).select(*join_keys, "smallest"), join_keys
        )
        next_cursors = large_group_cursors.join(
            token_sets.select("doc_id", "tokens", "weights"), "doc_id"
        )
        next_cursors = store(
            next_cursors.mapInArrow(
                partial(map, advance), f"{_WALKERS}, is_leading BOOLEAN"
            ),
            "walkers",
        )
        child_groups = store(_compute_group_stats(next_cursors), "prefix-groups")
        split_costs = child_groups.groupBy(col("parent").alias("path")).agg(
            F.sum("cost").alias("split_cost")
        )
        should_split = is_large & (
            coalesce("split_cost", lit(0)) < _WORTHWHILE_SHARE * col("cost")
        )
        leaf_groups, n_leaves = checkpoint_with_count(
            groups.join(split_costs, "path", "left").filter(~should_split),
            "prefix-groups",
        )
        leaf_dfs += [lookup_join(cursors, leaf_groups, join_keys)] if n_leaves else []
        cursors = next_cursors
        groups = child_groups.join(
            leaf_groups.selectExpr("path AS parent"), "parent", "left_anti"
        )


def family_links(
    members: DataFrame,
    shingles: DataFrame,
    threshold: Fraction,
    pruner: Pruner,
    block_weight: int,
    row_weight: int,
) -> DataFrame:
    """Return enough ``src`` to ``dst`` edges between components to connect all similar documents in each family.

    ``members`` has one row per ``doc_id``, with ``family``, ``component_id``, ``n_shingles`` and the ``signature``
    used by ``pruner``. ``shingles`` has one row per ``doc_id`` and distinct ``shingle`` hash.
    """
    token_sets = store(
        members.join(_build_token_sets(shingles), "doc_id"), "token-sets"
    )
    initial_state = [
        "0L AS parent",
        "family AS path",
        "0L AS place",
        "0L AS missed",
        "1L AS n_left",
        "true AS is_leading",
    ]
    cursors = token_sets.withColumn(
        "weight", size("tokens").cast("long") + row_weight
    ).selectExpr(*_CARRIED, *initial_state)
    grouped = _split_large_groups(cursors, token_sets, threshold, block_weight)
    flagged = grouped.withColumn(
        "active", expr("IF(by_leading, is_leading, component_id != heaviest)")
    )
    projected = flagged.select(
        "path", "doc_id", "place", "missed", "active", "group_weight", "active_weight"
    )
    blocks = assign_blocks(projected, col("doc_id"), block_weight)
    blocks_with_tokens = blocks.join(
        token_sets.select("doc_id", "component_id", "signature", "tokens", "weights"),
        "doc_id",
    )
    verify = partial(_find_spanning_links, threshold=threshold, pruner=pruner)
    return map_tiles(blocks_with_tokens, ["path"], verify, "src BIGINT, dst BIGINT")
