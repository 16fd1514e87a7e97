"""A read-only word list as a minimal acyclic transducer in one flat array.

Words with common endings share states. Every arc carries a number; the sum
along a word's path is the word's position in sorted order, which leads to its
ids. The array can be mapped from a file, so that all Python workers of a
machine share one copy, and it is walked for many words at once.
"""

from __future__ import annotations

import numpy as np

from gridmarket.llm.words import KeyIndex, ranges


def _minimal_states(words: list[bytes]) -> tuple[list[tuple], int]:
    """States (is the end of a word, arcs) of the smallest automaton for sorted words, and its root."""
    states: list[tuple] = []
    known: dict[tuple, int] = {}

    def freeze(node: list) -> int:
        state = (node[0], tuple(node[1]))
        if state not in known:
            known[state] = len(states)
            states.append(state)
        return known[state]

    path, last = [[False, []]], b""
    for word in [*words, b""]:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        while len(path) > common + 1:  # nothing more will be added below here
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(node)))
        for _ in word[common:]:
            path.append([False, []])
        if word:
            path[-1][0] = True
        last = word
    return states, freeze(path[0])


def compile_lexicon(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
    """Compile distinct non-empty words in sorted order, each with its ids."""
    states, root = _minimal_states(words)
    below: list[int] = []  # words that end in or below a state; a state comes after those that it leads to
    arcs: list[tuple[int, int, int]] = []
    for state, (final, ways) in enumerate(states):
        before = int(final)
        for letter, to in ways:
            arcs.append((state << 8 | letter, to, before))
            before += below[to]
        below.append(before)
    keys, targets, numbers = np.array(arcs, np.int64).reshape(-1, 3).T
    parts = [KeyIndex.build(keys).ravel(), targets, numbers, np.array([final for final, _ in states], np.int64),
             np.cumsum([0, *map(len, ids)]), np.array([i for own in ids for i in own], np.int64)]
    return np.concatenate([np.array([root, *map(len, parts)]), *parts])


class Lexicon:
    """Looks words up in a compiled array."""

    def __init__(self, compiled: np.ndarray):
        self.root, *sizes = compiled[:7].tolist()
        cuts = 7 + np.cumsum([0, *sizes])
        slots, self.target, self.number, self.final, self.first, self.flat = (
            compiled[a:b] for a, b in zip(cuts, cuts[1:]))
        self.arcs = KeyIndex(slots.reshape(2, -1))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Position of each word ``data[start:end]`` in the lexicon, -1 if it is absent."""
        found = np.full(len(starts), -1, np.int64)
        word, at = np.arange(len(starts)), starts.copy()
        state, total = np.full(len(starts), self.root), np.zeros(len(starts), np.int64)
        while len(word):
            arc = self.arcs.find(state << 8 | data[at])
            fits = arc >= 0
            word, at, arc = word[fits], at[fits] + 1, arc[fits]
            state, total = self.target[arc], total[fits] + self.number[arc]
            over = at == ends[word]
            whole = over & (self.final[state] == 1)
            found[word[whole]] = total[whole]
            word, at, state, total = word[~over], at[~over], state[~over], total[~over]
        return found

    def ids(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of found words, one after the other, and the number of ids of each."""
        lengths = self.first[found + 1] - self.first[found]
        return self.flat[ranges(self.first[found], lengths)], lengths
