"""Byte-pair encoding as a finite-state transducer from bytes to tokens.

A token sequence is a valid encoding if and only if no adjacent tokens would have merged across
their boundary. A nondeterministic transducer can therefore propose token boundaries and validate
each token against its predecessor. A deterministic state is the set of active candidates.
Their common token prefix is emitted immediately, so the output lags the input by a few tokens
regardless of input length. States are built lazily, since few are ever reached.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise

# End-of-input sentinel.
_END = (256,)

# The buffered bytes not yet emitted as tokens and, for each offset, the length of the token ending
# there, if any. A candidate is an offset at which the incomplete token may start.
State = tuple[bytes, tuple[int, ...]]

# The next state ID and the token IDs emitted by the transition.
Transition = tuple[int, tuple[int, ...]]


class Transducer:
    """Lazily determinised transducer for a vocabulary that contains every single-byte token.

    State 0 is the initial state. Once ``max_transitions`` transitions are cached, all states are
    evicted and rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 500_000):
        self._ranks = ranks
        self._max_moves = max_transitions
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._histories: dict[bytes, list[tuple[float, bytes, bytes]]] = {}
        self._forget()

    def run(self, data: Iterable[int]) -> Iterator[int]:
        """Encode bytes, yielding each token ID as soon as no later byte can change it."""
        state = 0
        for byte in chain(data, _END):
            state, emitted = self._moves.get(state << 9 | byte) or self._add_move(
                state, byte
            )
            if emitted:
                yield from emitted

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {b"": 0}
        self._states: list[State] = [(b"", (0,))]
        self._moves: dict[int, Transition] = {}
        self._shared: dict[tuple, tuple] = {}

    def _add_move(self, state: int, byte: int) -> Transition:
        """Add the transition for a byte or end of input, emitting the candidates' common prefix."""
        buffer, lengths = self._states[state]
        candidates = {len(buffer)}
        if byte not in _END:
            buffer += bytes([byte])
            lengths += (self._last_length(buffer, lengths),)
            candidates = {
                i for i in range(len(buffer) + 1) if buffer[i:] in self._unfinished
            }
        while len(candidates) > 1:
            candidates.remove(last := max(candidates))
            candidates.add(last - lengths[last])
        end = prefix_end = candidates.pop()
        emitted = ()
        while end:
            emitted = (self._ranks[buffer[end - lengths[end] : end]], *emitted)
            end -= lengths[end]

        transitions = self._moves
        if len(transitions) >= self._max_moves:
            self._forget()
        next_state = self._number(buffer[prefix_end:], (0, *lengths[prefix_end + 1 :]))
        transition = transitions[state << 9 | byte] = next_state, self._share(emitted)
        return transition

    def _number(self, buffer: bytes, lengths: tuple[int, ...]) -> int:
        state_id = self._numbers.setdefault(buffer, len(self._states))
        if state_id == len(self._states):
            self._states.append((buffer, self._share(lengths)))
        return state_id

    def _share(self, value: tuple) -> tuple:
        """Intern a tuple so that states and transitions share a single copy."""
        return self._shared.setdefault(value, value)

    def _last_length(self, buffer: bytes, lengths: tuple[int, ...]) -> int:
        """Return the length of the only valid final token for the buffered bytes."""
        for start, prev_length in enumerate(lengths):
            token = buffer[start:]
            if token in self._ranks and self._history(token)[-1][1] == token:
                if not start or self._stay_apart(
                    buffer[start - prev_length : start], token
                ):
                    return len(token)
        raise ValueError(f"the vocabulary cannot encode {buffer!r}")

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges by rank. Return True if no cross-boundary merge occurs."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, left_edge), (right_rank, right_edge, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(left_edge + right_edge, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_edge = next(left_steps)
            else:
                right_rank, right_edge, _ = next(right_steps)

    def _history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history as (next merge rank, first part, last part) per step."""
        if token not in self._histories:
            parts = [bytes([byte]) for byte in token]
            steps = []
            while not steps or steps[-1][0] < math.inf:
                ranks = [
                    self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)
                ] or [math.inf]
                i = ranks.index(min(ranks))
                steps.append((ranks[i], parts[0], parts[-1]))
                parts[i : i + 2] = [b"".join(parts[i : i + 2])]
            self._histories[token] = steps
        return self._histories[token]
