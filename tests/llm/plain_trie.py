"""Pure-Python reference implementation of the prefix trie."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return one row per trie node, i.e. per distinct prefix of conversation turns."""
    conv_ids = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids):
        children[node[:-1]].append(node)

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(subnode for child in children[node] for subnode in get_subtree(child)),
        ]

    def format_terminal_ids(node: tuple) -> str:
        return ",".join(
            str(conv_id)
            for conv_id in conv_ids[node]
            if len(conversations[conv_id]) == len(node)
        )

    return [
        {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": conv_ids[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": len(children[node]),
            "n_leaves": sum(not children[subnode] for subnode in get_subtree(node)),
            "saved_tokens": sum(
                (len(conv_ids[subnode]) - 1) * len(subnode[-1][1])
                for subnode in get_subtree(node)
                if subnode
            ),
            "ends_sha256": sha256(format_terminal_ids(node).encode()).hexdigest(),
        }
        for node, ids in conv_ids.items()
    ]
