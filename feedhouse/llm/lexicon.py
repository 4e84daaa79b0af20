"""Fuzzy matching of words against a list of terms."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import chain
from operator import getitem

STEM_MARK = "-"

# The cached automaton is cleared and rebuilt when its estimated size exceeds this limit.
MAX_AUTOMATON_BYTES = 64 * 1024 * 1024
_STATE_BYTES, _MOVE_BYTES = 400, 50


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for ``term``.

    Stems and short terms must match exactly, since one edit could turn them into ordinary words.
    """
    return 0 if len(term) < 5 or term.endswith(STEM_MARK) else 1 if len(term) < 9 else 2


class _State(dict):
    """A DFA state that maps each character to the next state, computed lazily.

    ``places`` packs the trie nodes reachable from the input so far and their minimum edit counts.
    """

    __slots__ = ("places", "match", "move")

    def __init__(
        self, packed_nodes: bytes, match: tuple[int, str] | None, transition: Callable
    ):
        self.places = packed_nodes
        self.match = match
        self.move = transition

    def __missing__(self, char: str) -> _State:
        return self.setdefault(char, self.move(self.places, char))


class Lexicon:
    """The intersection of a trie of terms with a Levenshtein automaton.

    A single pass compares a word with all terms, pruning a branch once the edit count exceeds the
    limit of every term in it. The DFA is built lazily as words are matched, so most characters
    cost one lookup. A term ending in ``-`` is a stem and matches any word with that prefix.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._allowance = [0]
        self._term_at: dict[int, str] = {}
        self._stem_ends: set[int] = set()
        for term in terms:
            self._add(term)
        self._restart()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(edits, term)`` for the closest match to ``word``, or None if there is none.

        Ties are broken by longest term, then lexicographic order.
        """
        if self._size > MAX_AUTOMATON_BYTES:
            self._restart()
        return reduce(getitem, word, self._start).match

    def _add(self, term: str) -> None:
        path = [0]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._allowance.append(0)
        for node in path:
            self._allowance[node] = max(self._allowance[node], allowed_edits(term))
        self._term_at[path[-1]] = term
        if term.endswith(STEM_MARK):
            self._stem_ends.add(path[-1])

    def _restart(self) -> None:
        self._states, self._size = {}, 0
        self._reach(edits_by_node := {}, 0, 0)
        self._start = self._state(edits_by_node)

    def _move(self, packed_nodes: bytes, char: str) -> _State:
        unpacked = array("i", packed_nodes)
        edits_by_node = {}
        for node, edits in zip(unpacked[0::2], unpacked[1::2]):
            self._reach(
                edits_by_node, node, 0 if node in self._stem_ends else edits + 1
            )
            for edge_char, child in self._children[node].items():
                self._reach(edits_by_node, child, edits + (edge_char != char))
        self._size += _MOVE_BYTES
        return self._state(edits_by_node)

    def _reach(self, edits_by_node: dict[int, int], node: int, edits: int) -> None:
        """Record a node and the descendants reachable by skipping characters (epsilon closure)."""
        if edits <= self._allowance[node] and edits < edits_by_node.get(
            node, edits + 1
        ):
            edits_by_node[node] = edits
            for child in self._children[node].values():
                self._reach(
                    edits_by_node, child, edits + (child not in self._stem_ends)
                )

    def _state(self, edits_by_node: dict[int, int]) -> _State:
        packed_nodes = array("i", chain(*sorted(edits_by_node.items()))).tobytes()
        if packed_nodes not in self._states:
            candidates = (
                (edits_by_node[node], self._term_at[node])
                for node in edits_by_node
                if node in self._term_at
            )
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(term)
            ]
            match = min(matches, key=lambda m: (m[0], -len(m[1]), m[1]), default=None)
            self._states[packed_nodes] = _State(packed_nodes, match, self._move)
            self._size += _STATE_BYTES + len(packed_nodes)
        return self._states[packed_nodes]
