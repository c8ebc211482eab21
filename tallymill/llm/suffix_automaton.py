"""A generalised suffix automaton: a compact index of all substrings of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton in which each state represents substrings with the same end positions.

    State 0 represents the empty string. ``length[state]`` is the length of the state's longest
    substring, and ``link[state]`` is its suffix link: the state of the longest suffix that also
    ends at other positions. Each symbol added creates at most two states.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(
        self, symbols: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Scan ``symbols``, tracking the longest indexed substring that ends at each position.

        Yields ``(end, state, length)`` wherever that match has at least ``min_length`` symbols.
        """
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if state := transitions[state].get(symbol, 0):
                match_length += 1
                if match_length >= min_length:
                    yield end, state, match_length

    def window_states(self, sequence: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``width`` symbols in an indexed sequence."""
        state = 0
        for end, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if end >= width:
                yield state

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._add_state({}, 0, self.length[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
