"""Sorting byte strings deep and shallow: quicksort on letters first, blind tries for long common prefixes."""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 64


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    high = min(len(a), len(b))
    if a[known:high] == b[known:high]:
        return high
    while high - known > 1:
        middle = (known + high) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            high = middle
    return known


class _Node:
    """A branching point: the depth at which its strings differ, and the child for each byte there (-1: end)."""

    __slots__ = ("children", "depth")

    def __init__(self, depth: int):
        self.depth, self.children = depth, {}


def blind_trie_order(strings: list[bytes], members: list[int]) -> tuple[list[int], list[int]]:
    """Members in the order of their strings, and each one's common prefix with the one before it.

    An insertion follows only the branching bytes to some leaf, compares once
    with its string, and branches off at the depth where they differ.
    """
    letter = lambda s, depth: s[depth] if depth < len(s) else -1
    root: _Node | list[int] = [members[0]]
    for i in members[1:]:
        s, path, at = strings[i], [], root
        while isinstance(at, _Node):
            path.append(at)
            at = at.children.get(letter(s, at.depth)) or next(iter(at.children.values()))
        other = strings[at[0]]
        depth = common_prefix(s, other)
        if depth == len(s) == len(other):
            at.append(i)
            continue
        while path and path[-1].depth > depth:
            path.pop()
        if path and path[-1].depth == depth:
            path[-1].children[letter(s, depth)] = [i]
            continue
        above = path[-1] if path else None
        below = above.children[letter(s, above.depth)] if above else root
        node = _Node(depth)
        node.children = {letter(other, depth): below, letter(s, depth): [i]}
        if above:
            above.children[letter(s, above.depth)] = node
        else:
            root = node
    order: list[int] = []
    prefix: list[int] = []
    stack: list[tuple[_Node | list[int], int]] = [(root, 0)]
    while stack:
        at, shared = stack.pop()
        if isinstance(at, _Node):
            first, *rest = sorted(at.children)
            stack += [(at.children[c], at.depth) for c in reversed(rest)]
            stack.append((at.children[first], shared))
        else:
            order += at
            prefix += [shared, *[len(strings[at[0]])] * (len(at) - 1)]
    return order, prefix


def deep_shallow_sort(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The strings' sorted order, and each one's common prefix with the one before it.

    Multikey quicksort takes eight bytes as a letter and splits all groups
    that are still equal together.  Groups equal to a depth of SHALLOW_BYTES
    go through blind tries.
    """
    n, letters = len(strings), SHALLOW_BYTES // 8
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    heads = np.frombuffer(b"".join([s[:SHALLOW_BYTES].ljust(SHALLOW_BYTES, b"\0") for s in strings]), np.uint8).reshape(n, -1)
    keys = heads.view(">u8").astype(np.uint64)
    order, group = np.arange(n), np.zeros(n, np.int64)
    tied = np.arange(n)
    for k in range(letters):
        key = keys[order[tied], k]
        by = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][by], key[by]
        new = np.ones(len(tied), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[tied][1:] != group[tied][:-1])
        group[tied] = tied[new][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    size = np.array([len(s) for s in strings])[order]
    differs = heads[order[1:]] != heads[order[:-1]]
    depth = np.where(differs.any(axis=1), differs.argmax(axis=1), SHALLOW_BYTES)
    prefix = np.concatenate([[0], np.minimum(depth, np.minimum(size[1:], size[:-1]))])
    edges = np.flatnonzero(np.diff(group[tied], prepend=-1, append=-1)) if len(tied) else []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        at = tied[a]
        found, shared = blind_trie_order(strings, order[at : at + b - a].tolist())
        order[at : at + b - a] = found
        prefix[at + 1 : at + b - a] = shared[1:]
        for edge in (at, at + b - a):
            if 0 < edge < n:
                prefix[edge] = common_prefix(strings[order[edge - 1]], strings[order[edge]])
    return order, prefix
