"""Byte-pair vocabularies: reading a tokenizer file and merging symbols exactly.

A vocabulary is read once by the caller and shipped to tasks as plain data, so
executors need no copy of the tokenizer file.
"""

from __future__ import annotations

import heapq
import json
import os
from dataclasses import dataclass, field


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file `name` in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from code point 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@dataclass
class Vocabulary:
    """Token ids, merges as `(left id, right id) -> (priority, merged id)`, and special strings."""

    ids: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    word_end: str = ""
    genuine: dict[int, bool] = field(default_factory=dict)
    edges: dict[tuple[int, bool], list[tuple[int, float]]] = field(default_factory=dict)
    halves: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.halves = {new: (*pair, rank) for pair, (rank, new) in self.merges.items()}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, ids = spec["model"], spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        end = model.get("end_of_word_suffix") or ""
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        return cls(ids, merges, {t["content"]: t["id"] for t in spec["added_tokens"]}, end)

    def symbols(self, letters: str) -> list[int]:
        """Ids of single letters; `letters` may end with the word-end mark, which belongs to the last letter."""
        if self.word_end and letters.endswith(self.word_end):
            body = letters[: -len(self.word_end)]
            return [*(self.ids[c] for c in body[:-1]), self.ids[body[-1] + self.word_end]]
        return [self.ids[c] for c in letters]

    def merge(self, letters: str) -> list[int]:
        """Byte-pair encode: always merge the pair of highest priority, leftmost first, in O(n log n)."""
        parts = self.symbols(letters)
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*self.merges[p], i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
        heap = [(rank, i, new, pair) for rank, new, i, pair in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n and (pair := (parts[left], parts[right])) in self.merges:
                    rank, new_id = self.merges[pair]
                    heapq.heappush(heap, (rank, left, new_id, pair))
        return [p for p in parts if p >= 0]

    def is_genuine(self, token: str) -> bool:
        """Whether `token`, taken as text, encodes to itself alone."""
        i = self.ids[token]
        if i not in self.genuine:
            self.genuine[i] = self.merge(token) == [i]
        return self.genuine[i]

    def edge(self, token: int, right: bool) -> list[tuple[int, float]]:
        """What stands at one end of `token` while it is built up: each part with the priority that absorbs it."""
        known = self.edges.get((token, right))
        if known is None:
            known, part, until = [], token, float("inf")
            while True:
                known.append((part, until))
                if part not in self.halves:
                    break
                left_half, right_half, until = self.halves[part]
                part = right_half if right else left_half
            known.reverse()
            self.edges[token, right] = known
        return known

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether text that is `left` followed by `right` encodes to these two tokens.

        It does unless, at some moment of the merging, the parts that meet at
        the seam form a pair that comes before the merges which absorb them.
        """
        a, b = self.edge(left, True), self.edge(right, False)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.merges.get((x, y))
            if across and across[0] < x_until and across[0] <= y_until:
                return False
            if x_until <= y_until:
                i += 1
                if i == len(a):
                    return True
            else:
                j += 1
