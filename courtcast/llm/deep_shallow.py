"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort is fast when strings differ early, but rescans long common prefixes. It
therefore stops at a shallow depth, and each group that is still tied is sorted with a blind trie,
which compares every string with just one other.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

SHALLOW_DEPTH = 32
_KEY_BYTES = 8


@dataclass(slots=True)
class _Branch:
    """A blind trie node. Stores the offset where its strings diverge, not their common prefix."""

    depth: int
    children: dict[bytes, "_Branch | list[int]"]


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[list[int], list[int]]:
    """Return suffix indices in sorted order and the common prefix length of each adjacent pair."""
    order = []
    for group in _multikey_quicksort(suffixes, shallow_depth):
        order.extend(group if len(group) == 1 else _blind_sort(suffixes, group))
    return order, [
        common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
    ]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix of two strings."""
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8


def _multikey_quicksort(
    suffixes: Sequence[bytes], shallow_depth: int
) -> Iterator[list[int]]:
    """Yield, in ascending order, groups of indices whose suffixes match up to ``shallow_depth``."""
    stack = [(list(range(len(suffixes))), 0)] if suffixes else []
    while stack:
        members, depth = stack.pop()
        if len(members) == 1 or depth >= shallow_depth:
            yield members
            continue
        keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in members]
        pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
        less, equal, greater = [], [], []
        for index, key in zip(members, keys):
            (equal if key == pivot else less if key < pivot else greater).append(index)
        if greater:
            stack.append((greater, depth))
        stack.append((equal, depth + _KEY_BYTES))
        if less:
            stack.append((less, depth))


def _blind_sort(suffixes: Sequence[bytes], members: list[int]) -> Iterator[int]:
    """Yield suffix indices in sorted order using a blind trie whose leaves group equal suffixes."""
    trie = {b"": [members[0]]}
    for index in members[1:]:
        suffix = suffixes[index]
        # Comparing only the branching bytes finds a leaf with the longest common prefix.
        leaf = trie[b""]
        while isinstance(leaf, _Branch):
            child = leaf.children.get(suffix[leaf.depth : leaf.depth + 1])
            leaf = child or next(iter(leaf.children.values()))
        closest = suffixes[leaf[0]]
        if closest == suffix:
            leaf.append(index)
            continue

        depth = common_prefix_length(suffix, closest)
        siblings, key = trie, b""
        while isinstance(node := siblings[key], _Branch) and node.depth < depth:
            siblings, key = node.children, suffix[node.depth : node.depth + 1]
        if not isinstance(node, _Branch) or node.depth > depth:
            node = siblings[key] = _Branch(depth, {closest[depth : depth + 1]: node})
        node.children[suffix[depth : depth + 1]] = [index]

    stack = [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack.extend(
                node.children[key] for key in sorted(node.children, reverse=True)
            )
        else:
            yield from node
