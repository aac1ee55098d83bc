"""A compressed radix (Patricia) trie of byte strings that stays within a memory budget."""

from collections.abc import Iterator
from typing import Generic, TypeVar

from courtcast.llm.deep_shallow import common_prefix_length

Value = TypeVar("Value")

# Approximate Python memory overhead of a node and its value, excluding the label.
_NODE_BYTES = 400


class Node(Generic[Value]):
    """A trie node with its incoming edge label. ``value`` is set if a key ends here."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node[Value]] = {}
        self.value: Value | None = None


class RadixTrie(Generic[Value]):
    """A trie that stores common prefixes once and compares keys byte for byte.

    When the trie exceeds ``max_bytes``, ``spill`` evicts the rightmost subtrees. Later inserts in
    the evicted key range are rejected, so each terminal node has seen every occurrence of its key.
    """

    # Inserting a key adds its own node and at most one branch node.
    KEY_OVERHEAD = 2 * _NODE_BYTES

    def __init__(self, max_bytes: int):
        self._root: Node[Value] = Node(b"")
        self._max_bytes = max_bytes
        self._last_held: bytes | None = None
        self.n_bytes = _NODE_BYTES

    def insert(self, key: bytes) -> Node[Value] | None:
        """Get or create the terminal node for ``key``. Return None if its subtree was spilled."""
        if self._last_held is not None and key > self._last_held:
            return None
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = Node(key[depth:])
                self.n_bytes += _NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_len = common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                suffix_node = child
                child = Node(child.label[:prefix_len])
                suffix_node.label = suffix_node.label[prefix_len:]
                child.children[suffix_node.label[0]] = suffix_node
                node.children[key[depth]] = child
                self.n_bytes += _NODE_BYTES
            node, depth = child, depth + len(child.label)
        return node

    def spill(self) -> Iterator[tuple[bytes, Value]]:
        """If the trie is over budget, shrink it to half the budget and return the evicted items.

        The smallest key is always retained, regardless of its length.
        """
        if self.n_bytes <= self._max_bytes:
            return iter(())
        stack = [(b"", self._root, self._root)]
        self._last_held, self.n_bytes = None, 0
        while stack:
            prefix, _, node = stack[-1]
            size = _NODE_BYTES + len(node.label)
            if (
                self._last_held is not None
                and 2 * (self.n_bytes + size) > self._max_bytes
            ):
                break
            stack[-1:] = _child_entries(prefix + node.label, node)
            self.n_bytes += size
            if node.value is not None:
                self._last_held = prefix + node.label
        for _, parent, node in stack:
            del parent.children[node.label[0]]
        return _traverse_items(stack)

    def items(self) -> Iterator[tuple[bytes, Value]]:
        """Iterate over the stored (key, value) pairs in ascending key order."""
        return _traverse_items([(b"", self._root, self._root)])


def _child_entries(path: bytes, parent: Node) -> list[tuple[bytes, Node, Node]]:
    """Return a (path, parent, child) stack entry for each child, with the leftmost child last."""
    return [
        (path, parent, parent.children[byte])
        for byte in sorted(parent.children, reverse=True)
    ]


def _traverse_items(
    stack: list[tuple[bytes, Node, Node]],
) -> Iterator[tuple[bytes, Value]]:
    while stack:
        prefix, _, node = stack.pop()
        path = prefix + node.label
        if node.value is not None:
            yield path, node.value
        stack += _child_entries(path, node)
