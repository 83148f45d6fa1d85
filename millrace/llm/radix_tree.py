"""Adaptive radix tree over byte strings: paths without branches are one node, and a node's layout
grows with the number of its children."""

from __future__ import annotations

from collections.abc import Iterator


class Few:
    """Up to 16 children: their first bytes in order, beside the children."""

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        place = self.bytes.find(byte)
        return None if place < 0 else self.nodes[place]

    def put(self, node: Node) -> Few | Some:
        if len(self.nodes) == 16:
            return Some(self.nodes).put(node)
        place = sum(byte < node.part[0] for byte in self.bytes)
        self.bytes.insert(place, node.part[0])
        self.nodes.insert(place, node)
        return self

    def ordered(self) -> list[Node]:
        return self.nodes


class Some:
    """Up to 48 children: for each possible first byte, the place of the child."""

    def __init__(self, nodes: list[Node]) -> None:
        self.places, self.nodes = bytearray(256), []
        for node in nodes:
            self.put(node)

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, node: Node) -> Some | Many:
        if len(self.nodes) == 48:
            return Many(self.nodes).put(node)
        self.nodes.append(node)
        self.places[node.part[0]] = len(self.nodes)
        return self

    def ordered(self) -> list[Node]:
        return [self.nodes[place - 1] for place in self.places if place]


class Many:
    """A slot for each possible first byte."""

    def __init__(self, nodes: list[Node]) -> None:
        self.slots: list[Node | None] = [None] * 256
        for node in nodes:
            self.put(node)

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, node: Node) -> Many:
        self.slots[node.part[0]] = node
        return self

    def ordered(self) -> list[Node]:
        return [node for node in self.slots if node]


class Node:
    """The bytes between the parent and this node, the value of a key that ends here, children."""

    __slots__ = ("part", "value", "children")

    def __init__(self, part: bytes, value: object = None) -> None:
        self.part, self.value = part, value
        self.children: Few | Some | Many = Few()


def _shared(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings of one length have in common."""
    differing = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (differing.bit_length() + 7) // 8


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        """Add a key; one that is there already gets the new value."""
        node, at = self.root, 0
        while True:
            part = node.part
            if not key.startswith(part, at):
                length = min(len(part), len(key) - at)
                length = _shared(part[:length], key[at:at + length])
                lower = Node(part[length:], node.value)
                lower.children = node.children
                node.part, node.value, node.children = part[:length], None, Few().put(lower)
            at += len(node.part)
            if at == len(key):
                node.value = value
                return
            below = node.children.get(key[at])
            if below is None:
                node.children = node.children.put(Node(key[at:], value))
                return
            node = below

    def aligned(self, width: int) -> Iterator[tuple[int, bytes, object]]:
        """Every prefix of a key whose length is a multiple of ``width``, parents first and in
        order: its parent's number among those returned, its last ``width`` bytes, its value.

        The empty prefix comes first, with parent -1.
        """
        yield -1, b"", self.root.value if not self.root.part else None
        number = 0
        stack = [(self.root, b"", 0)]
        while stack:
            node, rest, parent = stack.pop()
            path = rest + node.part
            whole = len(path) - len(path) % width
            for start in range(0, whole, width):
                ends = start + width == len(path)
                yield parent, path[start:start + width], node.value if ends else None
                number += 1
                parent = number
            stack += [(below, path[whole:], parent) for below in reversed(node.children.ordered())]
