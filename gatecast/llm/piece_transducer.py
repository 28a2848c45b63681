"""A SentencePiece BPE vocabulary compiled into a deterministic transducer that counts tokens.

A state is the consumed text whose tokenization may still change. A transition (arc) consumes one
character and emits the number of tokens that it finalizes. The full transducer would be huge and
real text reaches few of its states, so transitions are compiled lazily on first use.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np

from gatecast.llm.batches import BoundedCache
from gatecast.llm.merges import merge_pairs

SPACE_MARK = "▁"
START = 0

# Symbol 0 marks the end of a text. Symbols 1 to 4 are out-of-vocabulary characters, which fall back
# to one token for each of their 1 to 4 UTF-8 bytes. In-vocabulary characters start at FIRST_LETTER.
END_OF_TEXT = 0
FIRST_LETTER = 5
FIRST_CODE_POINT_BY_UTF8_LENGTH = (0, 0x80, 0x800, 0x10000)
CODE_POINTS = 0x110000

# Number of low bits in an arc that hold the emitted token count. The high bits hold the next state.
COUNT_BITS = 16
COUNT_MASK = 2**COUNT_BITS - 1

# Arcs are also stored in a direct-mapped cache, so that NumPy can look up thousands of them at once.
TABLE_BITS = 21
GOLDEN_RATIO_HASH = np.uint64(0x9E3779B97F4A7C15)

MAX_ARCS = 750_000

# Below this many lanes, a scalar loop is faster than vectorized operations.
FEW_LANES = 32


class PieceTransducer:
    """A token-counting transducer for the pieces in ``ranks``. Lower-ranked pieces are merged first."""

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = ranks
        self._open_prefixes = {
            piece[:size] for piece in ranks for size in range(len(piece))
        }
        self._merged = BoundedCache(lambda string: merge_pairs(string, ranks))

        self._letters = [""] * FIRST_LETTER + sorted(set("".join(ranks)))
        self._symbol_of = np.zeros(CODE_POINTS, np.int32)
        for n_bytes, first_code_point in enumerate(FIRST_CODE_POINT_BY_UTF8_LENGTH, 1):
            self._symbol_of[first_code_point:] = n_bytes
        self._symbol_of[_code_points("".join(self._letters))] = np.arange(
            FIRST_LETTER, len(self._letters)
        )
        self._symbol_of[ord(" ")] = self._symbol_of[ord(SPACE_MARK)]

        pairs = "".join(
            {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}
        )
        left_symbols, right_symbols = (
            self._symbol_of[_code_points(pairs)].astype(np.int64).reshape(-1, 2).T
        )
        self._inner_pairs = np.sort(left_symbols * len(self._letters) + right_symbols)
        self._forget_arcs()

    def tape(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts with leading spaces and end markers. Return the symbols and each text's end offset."""
        padded = [f" {text} " if text else " " for text in texts]
        ends = np.cumsum([len(text) for text in padded])
        symbols = self._symbol_of.take(_code_points("".join(padded)))
        symbols[ends - 1] = END_OF_TEXT
        return symbols, ends

    def synchronizes(self, prev_symbols: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbol pairs that occur in no piece. These lead to the same state from any state."""
        pairs = prev_symbols.astype(np.int64) * len(self._letters) + symbols
        return self._inner_pairs.searchsorted(
            pairs, "left"
        ) == self._inner_pairs.searchsorted(pairs, "right")

    def run(
        self,
        states: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process segments of ``symbols`` in lockstep and return the final state and token count of each."""
        longest_first = np.argsort(starts - ends)
        states = states[longest_first]
        starts = starts[longest_first]
        ends = ends[longest_first]
        counts = np.zeros(len(states), np.int64)
        negated_lengths = starts - ends
        n_steps = -negated_lengths[FEW_LANES] if len(states) > FEW_LANES else 0
        for step, n_lanes in enumerate(
            negated_lengths.searchsorted(-np.arange(n_steps))
        ):
            arcs = self._take(
                states[:n_lanes] * len(self._letters)
                + symbols[step:].take(starts[:n_lanes])
            )
            states[:n_lanes] = arcs >> COUNT_BITS
            counts[:n_lanes] += arcs & COUNT_MASK
        for lane in range(negated_lengths.searchsorted(-n_steps)):
            states[lane], count = self._run_alone(
                int(states[lane]), symbols[starts[lane] + n_steps : ends[lane]]
            )
            counts[lane] += count
        original_order = np.argsort(longest_first)
        return states[original_order], counts[original_order]

    def trim(self) -> None:
        """Clear the compiled arcs if there are more than ``MAX_ARCS``. Clearing invalidates all existing states."""
        if len(self._arcs) > MAX_ARCS:
            self._forget_arcs()

    def _forget_arcs(self) -> None:
        self._pending, self._state_of, self._arcs = [""], {"": START}, {}
        self._table = np.full((2**TABLE_BITS, 2), -1)

    def _take(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_HASH >> np.uint64(64 - TABLE_BITS)
        ).view(np.int64)
        cached_keys, arcs = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            arcs[misses] = [self._arc(key) for key in keys[misses].tolist()]
            self._table[slots[misses]] = np.column_stack([keys[misses], arcs[misses]])
        return arcs

    def _run_alone(self, state: int, symbols: np.ndarray) -> tuple[int, int]:
        count, n_symbols = 0, len(self._letters)
        for symbol in symbols.tolist():
            arc = self._arc(state * n_symbols + symbol)
            state = arc >> COUNT_BITS
            count = count + (arc & COUNT_MASK)
        return state, count

    def _arc(self, key: int) -> int:
        if key not in self._arcs:
            self._arcs[key] = self._compile(*divmod(key, len(self._letters)))
        return self._arcs[key]

    def _compile(self, state: int, symbol: int) -> int:
        text = self._pending[state] + self._letters[symbol]
        if symbol < FIRST_LETTER:
            return START << COUNT_BITS | self._cost(self._merged[text]) + symbol

        # For any continuation, some token starts at a position where the remaining text is a proper prefix
        # of a piece. The tokens in the common prefix of all those candidate tokenizations are final.
        candidates = [
            self._merged[text[:i]]
            for i in range(len(text) + 1)
            if text[i:] in self._open_prefixes
        ]
        final_tokens = commonprefix(candidates)
        pending = text[sum(map(len, final_tokens)) :]
        if pending not in self._state_of:
            self._state_of[pending] = len(self._pending)
            self._pending.append(pending)
        return self._state_of[pending] << COUNT_BITS | self._cost(final_tokens)

    def _cost(self, tokens: Sequence[str]) -> int:
        return sum(
            1 if token in self._ranks else len(token.encode()) for token in tokens
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
