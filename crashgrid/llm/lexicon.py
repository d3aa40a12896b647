"""A word list with token ids, as a minimal acyclic automaton in one memory-mapped file.

Words share prefixes and suffixes.  Each edge carries how many words precede those
behind it, so the sum along a path is the word's place in the sorted list, and the
place leads to its token ids.
"""

from __future__ import annotations

import numpy as np


def write_lexicon(path: str, words: dict[str, list[int]]) -> None:
    """Compile ``words`` (word to token ids) into the file ``path``."""
    listed = sorted((w.encode(), ids) for w, ids in words.items())
    known: dict[tuple, int] = {}
    below: list[int] = []  # words that end at or behind each state

    def close(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(known)
            below.append(state[0] + sum(below[target] for _, target in state[1]))
        return known[key]

    path_states: list[list] = [[0, []]]  # [word ends here, edges], from the root down

    def rewind(depth: int) -> None:
        while len(path_states) > depth + 1:
            done = close(path_states.pop())
            path_states[-1][1][-1] = (path_states[-1][1][-1], done)

    last = b""
    for word, _ in listed:
        depth = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        rewind(depth)
        for byte in word[depth:]:
            path_states[-1][1].append(byte)
            path_states.append([0, []])
        path_states[-1][0] = 1
        last = word
    rewind(0)
    root = close(path_states[0])

    edges = []
    for (final, outgoing), state in known.items():
        before = final
        for byte, target in outgoing:
            edges.append((state * 256 + byte, target, before))
            before += below[target]
    edges.sort()
    finals = [final for final, _ in known]
    ids = [i for _, own in listed for i in own]
    ends = np.cumsum([0, *(len(own) for _, own in listed)])
    head = [len(edges), len(finals), len(listed), len(ids), root, max((len(w) for w, _ in listed), default=0)]
    columns = np.array(edges, np.int64).reshape(-1, 3).T.ravel()
    np.concatenate([np.array(part, np.int64) for part in (head, columns, finals, ends, ids)]).tofile(path)


class Lexicon:
    """Read-only view of a compiled word list; processes on one machine share its pages."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        n_edges, n_states, n_words, n_ids, self._root, self._longest = data[:6].tolist()
        at = np.cumsum([6, n_edges, n_edges, n_edges, n_states, n_words + 1, n_ids])
        self._keys, self._targets, self._before, self._final, self._ends, self.ids = (data[a:b] for a, b in zip(at, at[1:]))

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all words at once: whether each is listed, and where in ``ids`` its own begin and how many they are."""
        coded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        letters = np.frombuffer(b"".join(coded), np.uint8)
        begins = np.cumsum(sizes) - sizes
        state, place = np.full(len(coded), self._root), np.zeros(len(coded), np.int64)
        alive = np.flatnonzero(sizes <= self._longest) if len(self._keys) else np.zeros(0, np.int64)
        found = np.zeros(len(coded), bool)
        for i in range(self._longest + 1):
            ended = sizes[alive] == i
            done, alive = alive[ended], alive[~ended]
            found[done] = self._final[state[done]] == 1
            if not len(alive):
                break
            key = state[alive] * 256 + letters[begins[alive] + i]
            edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            match = self._keys[edge] == key
            alive, edge = alive[match], edge[match]
            state[alive] = self._targets[edge]
            place[alive] += self._before[edge]
        place[~found] = 0
        starts = self._ends[place]
        return found, starts, np.where(found, self._ends[np.minimum(place + 1, len(self._ends) - 1)] - starts, 0)
