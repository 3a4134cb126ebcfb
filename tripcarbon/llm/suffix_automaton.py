"""Generalized suffix automaton that accepts every substring of a set of sequences (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Iterator

ROOT_STATE = 0


class SuffixAutomaton:
    """An automaton in which each state represents the substrings that share the same end positions.

    ``moves`` holds each state's transitions, ``depth`` the length of its longest substring, and ``link`` its
    suffix link: the state of the longest suffix that also ends at other positions. There are fewer than two
    states per symbol added.
    """

    def __init__(self) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.depth = [0]
        self.link = [-1]

    def add(self, sequence: Iterable[Hashable]) -> None:
        """Index all substrings of ``sequence``. Substrings never cross sequence boundaries."""
        state = ROOT_STATE
        for symbol in sequence:
            if symbol in self.moves[state]:
                state = self._exact_successor(state, symbol)
                continue
            suffix = state
            state = self._new_state({}, self.depth[state] + 1, ROOT_STATE)
            while suffix >= 0 and symbol not in self.moves[suffix]:
                self.moves[suffix][symbol] = state
                suffix = self.link[suffix]
            if suffix >= 0:
                self.link[state] = self._exact_successor(suffix, symbol)

    def longest_matches(self, stream: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol of ``stream``."""
        transitions = self.moves
        depth = self.depth
        suffix_links = self.link
        state = length = 0
        for symbol in stream:
            while state != ROOT_STATE and symbol not in transitions[state]:
                state = suffix_links[state]
                length = depth[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def _exact_successor(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        successor = self.moves[state][symbol]
        if self.depth[successor] == self.depth[state] + 1:
            return successor
        clone = self._new_state(
            dict(self.moves[successor]), self.depth[state] + 1, self.link[successor]
        )
        self.link[successor] = clone
        while state >= 0 and self.moves[state].get(symbol) == successor:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _new_state(
        self, transitions: dict[Hashable, int], depth: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.depth.append(depth)
        self.link.append(suffix_link)
        return len(self.moves) - 1
