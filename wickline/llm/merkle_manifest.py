"""A Merkle manifest of a corpus: a root hash that commits to every row, and an inclusion proof for each row.

Each source has a tree over its documents, ordered by id. A top-level tree combines the sources' subroots, ordered by
source name with nulls first. Each level is built by hashing the concatenated hex digests of ``fan_out`` consecutive
nodes with SHA-256, until one node remains. The last group in a level may be smaller.

A leaf's position is its rank in its source's id bitmap (``bitmap_rank``), so no source needs to be sorted or
collected. The position determines a block and a slot within it. One shuffle fills the blocks' slot arrays, each of
which reduces several levels to one node, and those nodes fill the blocks of the next tier. Proofs are then assembled
top-down.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.bitmap_rank import build_id_bitmaps, with_rank
from wickline.llm.columns import batch_udf, with_struct_fields
from wickline.llm.groups import stored
from wickline.llm.words import to_list_array
from wickline.operators.blocks import Blocks

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, holding the sibling digests before and after the node.
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_TYPE = "array<struct<before string, after string>>"
_BLOCK_KEYS = ["tree", "block"]

# Approximate number of slots a task processes at a time.
_SLICE_SLOTS = 8_192


class _SlotArray:
    """The Merkle subtree of one block: its nodes in slot order, and the sibling groups at each level.

    The block is reduced to a single node. Any block after the first has neighbors at every level, so it is hashed
    for ``height`` levels even if it reaches a single node sooner.
    """

    def __init__(
        self, slots: np.ndarray, nodes: list[str], fan_out: int, height: int
    ) -> None:
        level = np.empty(len(slots), object)
        level[slots] = nodes
        self.slots = slots
        self.fan_out = fan_out
        self.levels = []
        while len(level) > 1 or len(self.levels) < height:
            self.levels.append(list(batched(level, fan_out)))
            level = [
                sha256("".join(siblings).encode()).hexdigest()
                for siblings in self.levels[-1]
            ]
        self.top = level[0]

    def proofs(self) -> pa.ListArray:
        """Return the proof steps from each node to the block's root, in input order."""
        steps = []
        step_indices = np.zeros((len(self.slots), len(self.levels)), np.int64)
        for height, groups in enumerate(self.levels):
            step_indices[:, height] = len(steps) + self.slots // self.fan_out**height
            steps += [
                ("".join(siblings[:i]), "".join(siblings[i + 1 :]))
                for siblings in groups
                for i in range(len(siblings))
            ]
        return to_list_array(
            pa.array(steps, _PROOF_STEP_TYPE).take(step_indices.ravel()),
            np.full(len(step_indices), len(self.levels)),
        )


def _get_root_digests(arrays: list[_SlotArray]) -> list[str]:
    return [array.top for array in arrays]


def _collect_proofs(arrays: list[_SlotArray]) -> pa.ListArray:
    proofs = [array.proofs() for array in arrays]
    return to_list_array(pa.concat_arrays(proofs), np.array([*map(len, proofs)]))


@dataclass(frozen=True)
class TreeShape:
    """The number of children per node and of levels reduced per block. ``block_levels`` does not affect digests."""

    fan_out: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs at least two children, and a block at least one level"
            )

    @property
    def slots(self) -> int:
        """The number of nodes in a full block."""
        return self.fan_out**self.block_levels

    def blocks(self, nodes: DataFrame) -> DataFrame:
        """Group rows of ``tree``, ``rank`` and ``node`` by block, collecting them into an unordered ``members`` array."""
        member = F.struct(
            (F.col("rank") % self.slots).alias("slot"), *nodes.drop("tree").columns
        )
        partitioned = nodes.withColumn(
            "block", F.expr(f"rank div {self.slots}")
        ).repartition(*_BLOCK_KEYS)
        return partitioned.groupBy(*_BLOCK_KEYS).agg(
            F.collect_list(member).alias("members")
        )

    def tops(self, nodes: DataFrame) -> DataFrame:
        """Return the root of each block as a node of the next tier."""
        block_roots = self._reduce(self.blocks(nodes), _get_root_digests, "string")
        return stored(
            block_roots.selectExpr("tree", "block AS rank", "result AS node"), "tier"
        )

    def descend(self, nodes: DataFrame, parent_proofs: DataFrame) -> DataFrame:
        """Add ``proof``, ``subroot`` and ``root`` to each node by extending its block's entry in ``parent_proofs``."""
        parents = (
            parent_proofs.drop("node")
            .withColumnRenamed("rank", "block")
            .hint("shuffle_hash")
        )
        blocks = self._reduce(
            self.blocks(nodes).join(parents, _BLOCK_KEYS),
            _collect_proofs,
            f"array<{_PROOF_TYPE}>",
        )
        inherited_cols = [
            name for name in parents.columns if name not in ("block", "proof")
        ]
        members = blocks.select(
            *inherited_cols, "proof", F.inline(F.arrays_zip("members", "result"))
        )
        return members.select(
            *inherited_cols, "members.*", F.concat("result", "proof").alias("proof")
        ).drop("slot")

    def prove(
        self,
        nodes: DataFrame,
        max_nodes: int,
        prove_roots: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Recursively add proofs for trees of up to ``max_nodes`` nodes. ``prove_roots`` supplies their roots' proofs."""
        if max_nodes <= 1:
            return prove_roots(nodes)
        return stored(
            self.descend(
                nodes,
                self.prove(self.tops(nodes), -(-max_nodes // self.slots), prove_roots),
            ),
            "proofs",
        )

    def _reduce(
        self, blocks: DataFrame, extract_result: Callable, result_type: str
    ) -> DataFrame:
        """Build each block's subtree from its members and add the output of ``extract_result`` as ``result``."""
        fan_out, height = self.fan_out, self.block_levels

        def reduce_blocks(
            slots: pa.ListArray, nodes: pa.ListArray, block_ids: pa.Array
        ) -> dict:
            rows = zip(
                (block_slots.values.to_numpy() for block_slots in slots),
                nodes.to_pylist(),
                block_ids.to_pylist(),
            )
            return {
                "result": extract_result(
                    [
                        _SlotArray(*args, fan_out, height if block_id else 0)
                        for *args, block_id in rows
                    ]
                )
            }

        reduce_udf = batch_udf(reduce_blocks, f"result {result_type}", _SLICE_SLOTS)
        return with_struct_fields(
            blocks, reduce_udf("members.slot", "members.node", "block")
        )


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return a row's SHA-256. Each column is encoded as ``-`` if null, else as its UTF-8 byte length, ``:`` and text."""
    texts = (F.col(name).cast("string") for name in columns)
    fields = (
        F.nvl(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. Comparing it with a trusted root is enough to verify the row."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


def concat_sibling_digests(proof: Column | str) -> Column:
    """Concatenate all digests in a proof into one string, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )


def _compute_leaf_digests(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row's digest as ``node``, with a ``tree`` key that sorts by source name, nulls first."""
    tree = F.nvl(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    return docs.select(
        tree.alias("tree"),
        F.col("doc_id").cast("long"),
        leaf_digest(columns).alias("node"),
    )


@dataclass(frozen=True)
class Manifest:
    """Each document's rank and leaf digest, and the proof of each block of leaves. Leaf proofs are derived on demand."""

    leaves: DataFrame
    above: DataFrame
    columns: Sequence[str] = LEAF_COLUMNS
    shape: TreeShape = TreeShape()

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        columns: Sequence[str] = LEAF_COLUMNS,
        shape: TreeShape = TreeShape(),
    ) -> "Manifest":
        """Build a manifest from documents with a ``doc_id`` and a ``source``. Only ``columns`` are hashed.

        Nulls and empty strings hash differently, texts are hashed in full, and null sources are grouped as one source.
        Duplicate rows produce one leaf. If rows with the same source and id conflict, the smallest digest is used, and
        rows with a null id get no leaf; ``verify`` reports both cases. An empty input has no leaves and no root.
        """
        digests = _compute_leaf_digests(docs, columns).filter("doc_id IS NOT NULL")
        digests = stored(
            digests.groupBy("tree", "doc_id").agg(F.min("node").alias("node")),
            "digests",
        )
        bitmaps = build_id_bitmaps(digests, "tree", "doc_id")
        leaves = stored(with_rank(digests, bitmaps, "tree", "doc_id"), "leaves")
        n_sources, max_leaves = bitmaps.selectExpr(
            "count_if(before = 0)", "nvl(max(before + ids), 0)"
        ).first()

        def prove_root(root_node: DataFrame) -> DataFrame:
            return root_node.selectExpr(
                "*", f"cast(array() AS {_PROOF_TYPE}) AS proof", "node AS root"
            )

        def prove_subroots(subroots: DataFrame) -> DataFrame:
            source_nodes = subroots.selectExpr("'' AS tree", "tree AS name", "node")
            numbered = (
                Blocks.plan(source_nodes, ["tree"], "name")
                .spread(source_nodes)
                .filter("owned")
            )
            ranked = stored(
                numbered.selectExpr(*source_nodes.columns, "n - 1 AS rank"), "subroots"
            )
            with_proofs = shape.prove(ranked, n_sources, prove_root)
            return with_proofs.selectExpr(
                "name AS tree", "0L AS rank", "node", "proof", "node AS subroot", "root"
            )

        return cls(
            leaves,
            shape.prove(
                shape.tops(leaves), -(-max_leaves // shape.slots), prove_subroots
            ),
            columns,
            shape,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved at ``path``."""
        columns, *shape_args = spark.read.parquet(f"{path}/rules").first()
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in ("leaves", "above")),
            columns,
            TreeShape(*shape_args),
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory so that a copy of the corpus can be verified later or elsewhere."""
        metadata = [
            F.lit([*self.columns]),
            F.lit(self.shape.fan_out),
            F.lit(self.shape.block_levels),
        ]
        metadata = (
            self.leaves.sparkSession.range(1)
            .select(*metadata)
            .toDF("columns", "fan_out", "block_levels")
        )
        for name, df in [
            ("leaves", self.leaves),
            ("above", self.above),
            ("rules", metadata),
        ]:
            df.write.parquet(f"{path}/{name}")

    def root(self) -> str | None:
        """Return the root digest of the corpus, or ``None`` if the manifest is empty."""
        return next((row.root for row in self.above.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return each leaf's ``doc_id``, ``source``, per-source ``rank``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._named(self.shape.descend(self.leaves, self.above))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        If several rows share a source and id, one that differs from the leaf is checked. A leaf with no matching row
        has a null ``folded_root``. An id missing from the manifest for its source, including a null id, produces a row
        with null digests.
        """
        digest_bounds = [F.min("node").alias("least"), F.max("node").alias("greatest")]
        actual_digests = (
            _compute_leaf_digests(docs, self.columns)
            .groupBy("tree", "doc_id")
            .agg(*digest_bounds)
        )
        joined = self.leaves.join(actual_digests, ["tree", "doc_id"], "full")
        joined = stored(
            joined.selectExpr(
                *self.leaves.columns, "if(least = node, greatest, least) AS shown"
            ),
            "shown",
        )
        with_proofs = self.shape.descend(joined.filter("node IS NOT NULL"), self.above)
        all_rows = with_proofs.unionByName(
            joined.filter("node IS NULL"), allowMissingColumns=True
        )
        folded = self._named(all_rows, fold("shown", "proof").alias("folded_root"))
        return folded.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))

    @staticmethod
    def _named(df: DataFrame, *extra_cols: Column) -> DataFrame:
        source = F.expr("if(tree = '', NULL, substr(tree, 2)) AS source")
        return df.select(
            "doc_id",
            source,
            "rank",
            F.col("node").alias("leaf"),
            "subroot",
            "root",
            "proof",
            *extra_cols,
        )
