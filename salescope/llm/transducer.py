"""A byte-pair vocabulary compiled into a transducer that counts tokens.

Byte-pair encoding is regular: the encoding of a string is the only way to cut
it into tokens in which each two neighbours would not have merged with each
other. So after each letter, what can still happen depends on a bounded state:
the open tokens (starts from which the letters so far are the beginning of
some vocabulary entry), each with the last token before it and the number of
tokens up to there. Reading a letter moves to the next state and emits the
change in the number of tokens. States and transitions are built when a text
first needs them and kept for the life of the worker.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

#: Transitions kept by a worker; the table starts anew beyond it.
MAX_TRANSITIONS = 1_000_000


class TokenTransducer:
    """Counts the tokens of one pre-token, given in the vocabulary's own letters."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.end = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        # The last (first) symbol of a token as it grows, with the rank of the merge that absorbs it.
        self.right = {t: [(t, math.inf)] for t in model["vocab"]}
        self.left = {t: [(t, math.inf)] for t in model["vocab"]}
        reachable = set(self.right) - {a + b for a, b in merges}
        for rank, (a, b) in enumerate(merges):
            if a in reachable and b in reachable and self._first_merge(a, b) == (a, b):
                token = a + b
                reachable.add(token)
                self.right[token] = [*self.right[b][:-1], (b, rank), (token, math.inf)]
                self.left[token] = [*self.left[a][:-1], (a, rank), (token, math.inf)]
        self.tokens = reachable
        self.prefixes = {t[:i] for t in reachable for i in range(1, len(t))}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.start = (("", "", 0),)
        self.next: dict[tuple, dict[str, tuple]] = {}
        self.size = 0

    def _first_merge(self, a: str, b: str) -> tuple[str, str] | None:
        """The first merge across the border of two tokens that stand next to each other."""
        right, left, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = right[i], left[j]
            rank = self.rank.get((x, y), math.inf)
            if rank < x_ends and rank <= y_ends and rank < math.inf:  # equal ranks merge from the left
                return x, y
            if x_ends == y_ends == math.inf:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _apart(self, a: str, b: str) -> bool:
        if (known := self.neighbours.get((a, b))) is None:
            known = self.neighbours[a, b] = self._first_merge(a, b) is None
        return known

    def _step(self, state: tuple, letter: str) -> tuple[tuple, int]:
        """The next state, and the tokens gained (or lost, where the letter joins earlier tokens)."""
        last, count, opened = None, 0, []
        for text, before, base in state:
            grown = text + letter
            if last is None and grown in self.tokens and (not before or self._apart(before, grown)):
                last, count = grown, base + 1
            if grown in self.prefixes:
                opened.append((grown, before, base - 0))
        if last is None:
            raise ValueError(f"the vocabulary has no token for {letter!r}")
        now = [(text, before, base - count) for text, before, base in opened]
        return (*now, ("", last, 0)), count

    def count(self, word: str) -> int:
        """The number of tokens of one pre-token."""
        if not word:
            return 0
        state, total = self.start, 0
        for letter in [*word[:-1], word[-1] + self.end]:
            arcs = self.next.get(state)
            if arcs is None:
                arcs = self.next[state] = {}
            arc = arcs.get(letter)
            if arc is None:
                if self.size >= MAX_TRANSITIONS:
                    self.next, self.size = {}, 0
                    arcs = self.next[state] = {}
                arc = arcs[letter] = self._step(state, letter)
                self.size += 1
            state, gained = arc
            total += gained
        return total


@lru_cache(maxsize=2)
def transducer(tokenizer_json: str) -> TokenTransducer:
    """One compiled vocabulary for each worker process."""
    return TokenTransducer(tokenizer_json)
