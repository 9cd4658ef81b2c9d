"""Pure-Python reference implementation of Merkle trees."""

from hashlib import sha256
from typing import NamedTuple


class Document(NamedTuple):
    doc_id: int | None
    source: str | None
    lang: str | None
    n_chars: int | None
    text: str | None


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc: Document) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in doc
        )
    )


def fold(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree(
        [digest(*group) for group in groups], fanout
    )
    steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *parent_proof]
        for group_steps, parent_proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def proofs(docs: list[Document], fanout: int) -> list[tuple]:
    """Return each document with its leaf hash, language subtree root, root hash and inclusion proof."""
    langs = sorted(
        {doc.lang for doc in docs},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_docs = sorted(
        docs, key=lambda doc: (doc.doc_id is not None, doc.doc_id or 0, leaf_of(doc))
    )
    groups = [[doc for doc in sorted_docs if doc.lang == lang] for lang in langs]
    subroots, leaf_proofs = zip(
        *(build_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups)
    )
    root, subroot_proofs = build_merkle_tree(list(subroots), fanout)
    return [
        (doc, leaf_of(doc), subroot, root, leaf_proof + subroot_proof)
        for group, subroot, group_proofs, subroot_proof in zip(
            groups, subroots, leaf_proofs, subroot_proofs
        )
        for doc, leaf_proof in zip(group, group_proofs)
    ]
