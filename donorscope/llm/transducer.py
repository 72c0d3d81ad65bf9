"""A finite-state transducer for byte-pair-encoding vocabularies, built as texts need it.

A merge-based encoding is the only way to cut a word into pieces in which every two neighbours
would also be cut that way on their own. So the encoding can be followed from left to right: the
state holds every piece that may still be growing, with the piece before it and the token count
there. One step reads a symbol and tells the new state, the piece that ends the encoding of the
text so far, and by how much the token count changed. Equal states are shared and steps are
kept, so a symbol costs one lookup once its step is known.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

MAX_STEPS = 600_000


class Transducer:
    """``pieces``: each piece's symbols -> its id; ``rank``: how early two neighbouring pieces (as symbol
    tuples) merge, None if never. Every symbol of the texts must be a piece of its own."""

    def __init__(self, pieces: dict[Sequence[str], int], rank: Callable[[tuple, tuple], int | None]):
        self.rank = rank
        self.symbols = {i: tuple(p) for p, i in pieces.items()}
        self.root: dict = {}
        self.nodes = {id(self.root): self.root}
        for piece, i in pieces.items():
            node = self.root
            for symbol in piece:
                node = node.setdefault(symbol, {})
                self.nodes[id(node)] = node
            node[None] = i
        self.fits: dict[int, bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states; they are built again when needed, so memory stays bounded."""
        self.steps = 0
        if len(self.fits) > MAX_STEPS:
            self.fits.clear()
        self.states: dict[bytes, dict] = {}
        self.start = self._state([(self.root, None, 0)])

    def _state(self, growing: list) -> dict:
        """The state with these growing pieces, which it holds packed, as there are many states."""
        key = array("q", [x for n, b, c in growing for x in (id(n), -1 if b is None else b, c)]).tobytes()
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = {None: key}
        return state

    def merged(self, symbols: Iterable[str]) -> list[tuple]:
        """The encoding of ``symbols`` by the merge rules themselves: lowest rank first, leftmost first."""
        parts = [(s,) for s in symbols]
        while len(parts) > 1:
            ranks = [(r, i) for i in range(len(parts) - 1) if (r := self.rank(parts[i], parts[i + 1])) is not None]
            if not ranks:
                break
            _, i = min(ranks)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fit(self, left: int | None, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding."""
        both = (-1 if left is None else left) << 32 | right  # one number takes less memory than a pair
        known = self.fits.get(both)
        if known is None:
            pair = [self.symbols[i] for i in (left, right) if i is not None]
            known = self.fits[both] = self.merged(s for p in pair for s in p) == pair
        return known

    def step(self, state: dict, symbol: str) -> tuple[dict, int, int]:
        """(next state, piece that now ends the encoding, change of the token count)."""
        grown, last, gain = [], None, 0
        packed = iter(array("q", state[None]))
        for place, before, count in zip(packed, packed, packed):
            if (node := self.nodes[place].get(symbol)) is None:
                continue
            before = None if before < 0 else before
            grown.append((node, before, count))
            if last is None and None in node and self._fit(before, node[None]):
                last, gain = node[None], count + 1
        if last is None:
            raise KeyError(symbol)
        growing = [(n, b, c - gain) for n, b, c in grown if len(n) > (None in n)] + [(self.root, last, 0)]
        to = self._state(growing)
        state[symbol] = found = (to, last, gain)
        self.steps += 1
        return found

    def count(self, symbols: Iterable[str]) -> int:
        """Number of pieces in the encoding of ``symbols``."""
        if self.steps > MAX_STEPS:
            self.reset()
        state, total = self.start, 0
        for symbol in symbols:
            state, _, gain = state.get(symbol) or self.step(state, symbol)
            total += gain
        return total

    def encode(self, symbols: Sequence[str]) -> list[int]:
        """Piece ids: one pass forward, then back from the end along the pieces' lengths."""
        if self.steps > MAX_STEPS:
            self.reset()
        state, ends = self.start, []
        for symbol in symbols:
            state, last, _ = state.get(symbol) or self.step(state, symbol)
            ends.append(last)
        at, ids = len(ends), []
        while at:
            ids.append(ends[at - 1])
            at -= len(self.symbols[ids[-1]])
        return ids[::-1]
