"""Merkle manifest of a dataset: a single root digest over all rows, plus an inclusion proof for each row.

Every row is a *leaf*. The leaves of a group, such as a language, are ordered by ``doc_id``, and each run of ``fanout``
nodes is hashed into a parent until one node remains, the group's *subroot*. The subroots, ordered by group, are hashed
into the *root* in the same way. Digests are SHA-256 and are concatenated as lowercase hex strings.

Each level is built with a self-join on computed indices: every node is mapped to the index of the first node in its
run, and that row emits the parent. The join key is (group, index), so even a large group is distributed across the
cluster. Texts are hashed map-side, so only digests are shuffled. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from doiweave import filesystem
from doiweave.errors import IncompleteTableError
from doiweave.llm.frames import store, checkpoint_with_metrics
from doiweave.operators.joins import lookup_join
from doiweave.operators.keyed import union_all
from doiweave.operators.ordered_groups import (
    group_count,
    apply_group_windows,
    group_row_number,
)
from doiweave.sinks.tables import write_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_KEY = ["tree", "index"]
_PARENT_KEY = ["tree", "parent"]
_PROOF_SCHEMA = "ARRAY<STRUCT<before: STRING, after: STRING>>"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<string value>``, or as ``-`` if null."""
    texts = (col(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-")) for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and the siblings ``before`` and ``after`` it at each level."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the next level of every tree whose ``width`` is greater than one, including each node's ``children``."""
    child_nodes = nodes.filter("width > 1")
    slot = col("index") % fanout
    first_index = col("index").bitwiseXOR(1) if fanout == 2 else col("index") - slot
    sibling = struct(slot.alias("slot"), "digest").alias("sibling")
    siblings = child_nodes.filter(slot > 0).select(
        "tree", first_index.alias("index"), sibling
    )
    by_parent = (
        child_nodes.filter(slot == 0)
        .join(siblings, _NODE_KEY, "left")
        .groupBy(*_NODE_KEY, "width", "digest")
    )
    return by_parent.agg(
        sort_array(collect_list("sibling"))["digest"].alias("others")
    ).selectExpr(
        "tree",
        f"index DIV {fanout} AS index",
        f"(width - 1) DIV {fanout} + 1 AS width",
        "sha2(concat_ws('', digest, others), 256) AS digest",
        "array_prepend(others, digest) AS children",
    )


@dataclass(frozen=True)
class _Forest:
    """Merkle trees stored as one DataFrame per level, leaves first. Nodes have a ``tree``, ``index`` and ``digest``."""

    levels: list[DataFrame]
    fanout: int

    @classmethod
    def grow(cls, leaves: DataFrame, order_by: str, fanout: int) -> "_Forest":
        """Sort each tree's leaves by ``order_by`` (nulls first), then by digest, and hash them level by level."""
        keyed = leaves.withColumn("order", struct(order_by))
        indexed = apply_group_windows(
            keyed,
            ["tree"],
            ["order", "digest"],
            index=group_row_number(),
            width=group_count(),
        )
        nodes = indexed.withColumn("index", col("index") - 1).drop("order")
        levels = []
        while True:
            level, metrics = checkpoint_with_metrics(
                nodes, "merkle-level", width=F.max("width")
            )
            levels.append(level)
            if (metrics["width"] or 0) <= 1:
                return cls(levels, fanout)
            nodes = _build_parent_level(level, fanout)

    def tops(self) -> DataFrame:
        """Return each ``tree`` with its ``height`` and the ``digest`` of its root node."""
        return union_all(
            nodes.filter("width = 1").select(
                "tree", lit(height).alias("height"), "digest"
            )
            for height, nodes in enumerate(self.levels)
        )

    def with_proofs(self, leaf_refs: DataFrame, tree_roots: DataFrame) -> DataFrame:
        """Add ``proof`` and ``roots`` to rows that reference a leaf. Each proof ends with its tree's in ``tree_roots``.

        Proofs are propagated top-down, so the longest ones, those of the leaves, are never shuffled. Only the leaf
        join can be skewed: any number of rows may reference the same leaf, whereas an inner node has few siblings.
        """
        slot = f"int(index % {self.fanout})"
        step = f"""struct(concat_ws('', slice(children, 1, {slot})) AS before,
                          concat_ws('', slice(children, {slot} + 2, {self.fanout})) AS after)"""
        extended_proof = expr(
            f"IF(children IS NULL, proof, array_prepend(proof, {step}))"
        )
        root_parents = tree_roots.selectExpr(
            "*", "0L AS parent", "CAST(NULL AS ARRAY<STRING>) AS children"
        )
        parent_proofs = []
        for height, nodes in reversed(list(enumerate([leaf_refs, *self.levels[1:]]))):
            parents = union_all(
                [
                    root_parents.filter(col("height") == height).drop("height"),
                    *parent_proofs,
                ]
            )
            level = nodes.withColumnRenamed("children", "own").withColumn(
                "parent", expr(f"index DIV {self.fanout}")
            )
            joined = (
                level.join(parents, _PARENT_KEY)
                if height
                else lookup_join(level, parents, _PARENT_KEY)
            )
            with_proof = joined.withColumn("proof", extended_proof).drop(
                "parent", "children"
            )
            parent_proofs = [
                with_proof.withColumnsRenamed(
                    {"index": "parent", "own": "children"}
                ).drop("width", "digest")
            ]
        return with_proof


@dataclass(frozen=True)
class MerkleManifest:
    """Merkle trees over a table of documents. Stores ids and digests, but no text.

    Rows with a duplicate ``doc_id`` each get a leaf, ordered by digest, and null ids sort first. Groups are sorted in
    byte order, with null as a separate group that sorts first. The subroot of a single-row group is that row's leaf.
    Columns outside ``fields`` are ignored, and an empty table has no root.
    """

    fields: tuple[str, ...]
    _trees: _Forest
    _tops: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        group_by: str = "lang",
        fields: Sequence[str] = DOCUMENT_FIELDS,
        fanout: int = 8,
    ) -> "MerkleManifest":
        """Build a manifest over all rows of ``docs``, scanning them once."""
        if fanout < 2:
            raise ValueError("A parent needs room for at least two children.")
        tree = coalesce(concat(lit("+"), col(group_by).cast("string")), lit("")).alias(
            "tree"
        )
        leaves = docs.select(
            tree, col("doc_id").cast("long"), leaf_digest(fields).alias("digest")
        )
        trees = _Forest.grow(store(leaves, "merkle-leaves"), "doc_id", fanout)

        subroots = trees.tops().selectExpr(
            "'' AS tree", "tree AS subtree", "height AS subtree_height", "digest"
        )
        root_tree = _Forest.grow(store(subroots, "merkle-subroots"), "subtree", fanout)
        root = root_tree.tops().selectExpr(
            "tree",
            "height",
            "digest AS roots",
            f"CAST(array() AS {_PROOF_SCHEMA}) AS proof",
        )
        subroot_proofs = root_tree.with_proofs(root_tree.levels[0], root).selectExpr(
            "subtree AS tree",
            "subtree_height AS height",
            "struct(digest AS subroot, roots AS root) AS roots",
            "proof",
        )
        return cls(tuple(fields), trees, store(subroot_proofs, "merkle-tops"))

    def save(self, folder: str) -> None:
        """Write the manifest as Parquet tables. Raises ``FileExistsError`` if ``folder`` holds a complete manifest."""
        spark = self._tops.sparkSession
        levels = self._trees.levels
        if filesystem.exists(spark, f"{folder}/settings/_SUCCESS"):
            raise FileExistsError(f"{folder} already holds a manifest.")
        for name, table in {
            "tops": self._tops,
            **{f"level-{n}": nodes for n, nodes in enumerate(levels)},
        }.items():
            write_table(table, folder, name)
        settings = {
            "fields": list(self.fields),
            "fanout": self._trees.fanout,
            "n_levels": len(levels),
        }
        settings_df = spark.range(0, 1, 1, 1).select(
            *(lit(value).alias(name) for name, value in settings.items())
        )
        write_table(settings_df, folder, "settings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MerkleManifest":
        if not filesystem.exists(spark, f"{folder}/settings/_SUCCESS"):
            raise IncompleteTableError(f"{folder} holds no finished manifest.")
        fields, fanout, n_levels = spark.read.parquet(f"{folder}/settings").first()
        levels = [spark.read.parquet(f"{folder}/level-{n}") for n in range(n_levels)]
        return cls(
            tuple(fields), _Forest(levels, fanout), spark.read.parquet(f"{folder}/tops")
        )

    def root(self) -> str | None:
        """Return the root digest to publish, or ``None`` if the manifest is empty."""
        return next((row.root for row in self._tops.select("roots.root").take(1)), None)

    def subroots(self) -> DataFrame:
        """Return each ``group`` as a string, with its ``subroot``. Compare across releases to find changed groups."""
        return self._tops.selectExpr(
            "substring(nullif(tree, ''), 2) AS group", "roots.subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

        The proof is in the format expected by :func:`compute_root_from_proof`.
        """
        with_proof = self._trees.with_proofs(self._trees.levels[0], self._tops)
        return with_proof.selectExpr("doc_id", "digest AS leaf", "roots.*", "proof")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` columns, the recomputed ``folded_root`` and a ``verified`` flag for each row.

        Each row is checked against the leaf with its ``doc_id``. If there are several, the one with a matching digest
        is used, falling back to the first. A row whose id is not in the manifest gets nulls and fails verification.
        """
        # Wrap the id in a struct to make the join null-safe.
        key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
        current = store(
            docs.select(key, leaf_digest(self.fields).alias("digest")), "merkle-current"
        )
        leaves = self._trees.levels[0]
        first_leaf = F.min(struct(*_NODE_KEY, col("digest").alias("leaf")))
        matched_by_id = lookup_join(
            current, leaves.groupBy(key).agg(first_leaf.alias("of_id")), "key", "left"
        )
        versions = leaves.groupBy(key, "digest").agg(first_leaf.alias("equal"))
        matched = lookup_join(
            matched_by_id, versions, ["key", "digest"], "left", keys_like=current
        )
        matched = store(
            matched.selectExpr(
                "key.doc_id", "digest", "coalesce(equal, of_id) AS place"
            ),
            "merkle-places",
        )

        with_proof = self._trees.with_proofs(
            matched.select("doc_id", "digest", "place.*"), self._tops
        )
        recomputed = with_proof.select(
            "doc_id",
            "leaf",
            "roots.*",
            "proof",
            compute_root_from_proof("digest", "proof").alias("folded_root"),
        )
        results = union_all(
            [recomputed, matched.filter("place IS NULL").select("doc_id")]
        )
        return results.withColumn(
            "verified", expr("coalesce(folded_root = root, false)")
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of manifest rows that were deleted or modified in ``docs``."""
        current_leaves = store(
            docs.select(leaf_digest(self.fields).alias("leaf")).distinct(),
            "merkle-present",
        )
        leaves = self._trees.levels[0].selectExpr("doc_id", "digest AS leaf")
        return lookup_join(leaves, current_leaves, "leaf", "left_anti").select(
            "doc_id", "leaf"
        )

    def changes_since(self, previous: "MerkleManifest") -> DataFrame:
        """Return each ``doc_id`` that differs from a previous release, with its ``change``: added, removed or changed.

        No text is read, and only the leaves of groups whose subroots differ are shuffled. An id with several rows is
        reported as added if it only gained rows, or removed if it only lost rows. Null counts as a single id.
        """
        if previous.fields != self.fields:
            raise ValueError("Manifests over different fields cannot be compared.")
        signed_manifests = ((self, 1), (previous, -1))

        def diff_counts(signed_dfs: list[DataFrame], *keys: str) -> DataFrame:
            return (
                union_all(signed_dfs)
                .groupBy(*keys)
                .agg(F.sum("sign").alias("gain"))
                .filter("gain != 0")
            )

        subroots = [
            manifest._tops.selectExpr("tree", "roots.subroot", f"{sign} AS sign")
            for manifest, sign in signed_manifests
        ]
        changed_trees = store(
            diff_counts(subroots, "tree", "subroot").select("tree").distinct(),
            "merkle-changed-trees",
        )
        leaves = [
            manifest._trees.levels[0].withColumn("sign", lit(sign))
            for manifest, sign in signed_manifests
        ]
        leaf_deltas = diff_counts(
            [lookup_join(df, changed_trees, "tree", "left_semi") for df in leaves],
            "doc_id",
            "digest",
        )
        change = (
            when(F.min("gain") > 0, "added")
            .when(F.max("gain") < 0, "removed")
            .otherwise("changed")
        )
        return leaf_deltas.groupBy("doc_id").agg(change.alias("change"))
