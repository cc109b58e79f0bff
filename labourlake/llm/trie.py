"""A double-array trie (Aoe, 1989) with vectorised prefix search from many start positions."""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

NOT_FOUND = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node n transitions to `base[n] + c` on character code c if `check[base[n] + c] == n`.

    `codes` maps Unicode code points to character codes, assigned in descending order of frequency.
    Characters that appear in no key map to 0.
    """

    codes: np.ndarray
    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[str, int]) -> Self:
        """Build a trie from non-empty keys, using first-fit allocation for each node's children."""
        char_to_code = {
            char: code
            for code, (char, _) in enumerate(Counter("".join(entries)).most_common(), 1)
        }
        alphabet_size = len(char_to_code) + 1
        occupied = bytearray([1]) + bytearray(2 * alphabet_size)
        base, check, values = {}, {}, {}
        stack = [(0, 0, list(entries))]
        while stack:
            node, depth, keys = stack.pop()
            children = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    values[node] = entries[key]
                else:
                    children[char_to_code[key[depth]]].append(key)
            if not children:
                continue
            min_code = min(children)
            offset = occupied.find(0, min_code) - min_code
            while any(occupied[offset + code] for code in children):
                offset = occupied.find(0, offset + min_code + 1) - min_code
            base[node] = offset
            for code, child_keys in children.items():
                occupied[offset + code], check[offset + code] = 1, node
                stack.append((offset + code, depth + 1, child_keys))
            occupied += bytearray(max(offset + 3 * alphabet_size - len(occupied), 0))

        def to_dense(sparse: dict[int, int], size: int, default: int) -> np.ndarray:
            dense = np.full(size, default, np.int32)
            dense[list(sparse)] = list(sparse.values())
            return dense

        codes = to_dense(
            {ord(char): code for char, code in char_to_code.items()},
            sys.maxunicode + 1,
            0,
        )
        size = len(occupied)
        return cls(
            codes,
            to_dense(base, size, 0),
            to_dense(check, size, NOT_FOUND),
            to_dense(values, size, NOT_FOUND),
        )

    def matches(
        self, code_points: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and values of the keys found in a text, for key lengths 1, 2, 3...

        A match starting at position i is at most `max_lengths[i]` characters long.
        """
        codes = self.codes[code_points]
        starts = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.int32)
        depth = 0
        while len(starts):
            children = self.base[nodes] + codes[starts + depth]
            has_transition = self.check[children] == nodes
            values = np.where(has_transition, self.values[children], NOT_FOUND)
            yield starts[values != NOT_FOUND], values[values != NOT_FOUND]
            depth += 1
            is_active = has_transition & (max_lengths[starts] > depth)
            starts = starts[is_active]
            nodes = children[is_active]
