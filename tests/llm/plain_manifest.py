"""Sort-based reference implementation of the Merkle manifest in pure Python."""

from tests.llm.corpora import sha256
from wickline.llm.merkle_manifest import LEAF_COLUMNS


def reference_leaf_digest(row: dict) -> str:
    values = (row[name] for name in LEAF_COLUMNS)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[dict]]]:
    """Build a Merkle tree and return its root and the inclusion proof for each input node."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index // leaves_per_node
            start = index - index % fan_out
            proof.append(
                {
                    "before": "".join(nodes[start:index]),
                    "after": "".join(nodes[index + 1 : start + fan_out]),
                }
            )
        nodes = [
            sha256("".join(nodes[start : start + fan_out]))
            for start in range(0, len(nodes), fan_out)
        ]
        leaves_per_node *= fan_out
    return nodes[0], proofs


def reference_proofs(rows: list[dict], fan_out: int = 3) -> list[dict]:
    """Compute the expected ``Manifest.proofs`` output for rows with distinct ids, sorted by id."""
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    source_leaves = [
        sorted(
            (row["doc_id"], reference_leaf_digest(row))
            for row in rows
            if row["source"] == name
        )
        for name in sources
    ]
    subtrees = [
        build_reference_tree([leaf for _, leaf in leaves], fan_out)
        for leaves in source_leaves
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    columns = ("doc_id", "source", "rank", "leaf", "subroot", "root", "proof")
    proof_rows = [
        dict(
            zip(
                columns,
                (
                    doc_id,
                    source,
                    rank,
                    leaf,
                    subroot,
                    root,
                    proofs[rank] + subroot_proof,
                ),
            )
        )
        for source, leaves, (subroot, proofs), subroot_proof in zip(
            sources, source_leaves, subtrees, subroot_proofs
        )
        for rank, (doc_id, leaf) in enumerate(leaves)
    ]
    return sorted(proof_rows, key=lambda row: row["doc_id"])
