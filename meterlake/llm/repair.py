"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat), with random access.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass counts all pairs and replaces
the most frequent ones in a batch, preferring the more frequent pair where two overlap. Compression stops when no
pair saves more space than its rule costs, or the rule limit is reached. Each rule stores its expanded length, so
any range of ids can be decoded without expanding the preceding symbols.
"""

from dataclasses import dataclass

import numpy as np

from meterlake.llm.arrays import lengths_to_offsets, ranges, run_start_mask

MAX_RULES = 16_000
SYMBOLS_PER_INDEX_ENTRY = 256

# A rule costs two symbols and a length, and saves one symbol per use.
_MIN_PAIR_FREQUENCY = 5
_FIRST_PASS_RULES = 512
_GROWTH_PER_PASS = 3
_SLOT_BITS = 18
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `terminals` are token ids; symbol `terminals + r` represents the pair `rules[r]`.

    That pair expands to `lengths[r]` ids. `marks` is a sparse offset index: `marks[i]` is the number of ids before
    symbol `i * SYMBOLS_PER_INDEX_ENTRY` of `sequence`.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def to_fields(self) -> dict[str, int | bytes]:
        """Serialize to little-endian arrays, with `symbol_bytes` bytes per symbol, 32-bit `lengths` and 64-bit `marks`."""
        symbol_dtype = self.sequence.dtype.newbyteorder("<")
        return {
            "terminals": self.terminals,
            "symbol_bytes": symbol_dtype.itemsize,
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "lengths": self.lengths.astype("<u4").tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
            "marks": self.marks.astype("<i8").tobytes(),
        }

    @classmethod
    def from_fields(cls, fields: dict) -> "Grammar":
        symbol_dtype = f"<u{fields['symbol_bytes']}"
        return cls(
            fields["terminals"],
            np.frombuffer(fields["rules"], symbol_dtype).reshape(-1, 2),
            np.frombuffer(fields["lengths"], "<u4"),
            np.frombuffer(fields["sequence"], symbol_dtype),
            np.frombuffer(fields["marks"], "<i8"),
        )

    def extract(self, start: int, count: int) -> np.ndarray:
        """Decode `count` ids from offset `start`, expanding only the symbols that overlap the range at each depth."""
        symbol_lengths = self._sizes()
        first, last = np.searchsorted(self.marks, [start, start + count], "right")
        symbols = self.sequence[
            (first - 1) * SYMBOLS_PER_INDEX_ENTRY : last * SYMBOLS_PER_INDEX_ENTRY
        ]
        skip = start - self.marks[first - 1]
        while count:
            offsets = lengths_to_offsets(symbol_lengths[symbols])
            first = np.searchsorted(offsets, skip, "right") - 1
            symbols = symbols[first : np.searchsorted(offsets, skip + count)]
            skip = skip - offsets[first]
            if (symbols < self.terminals).all():
                return symbols.astype("<u4")
            symbols = self._unfold(symbols)
        return np.zeros(0, "<u4")

    def expand(self) -> np.ndarray:
        """Decode all ids. Each distinct symbol is expanded once, and the output is assembled from those expansions."""
        symbol_lengths = self._sizes()
        is_used = np.bincount(self.sequence, minlength=len(symbol_lengths)) > 0
        expansions, starts = np.flatnonzero(is_used), lengths_to_offsets(
            symbol_lengths * is_used
        )
        while (expansions >= self.terminals).any():
            expansions = self._unfold(expansions)
        expansions = expansions.astype("<u4")
        chunks = _split_into_chunks(self.sequence)
        return np.concatenate(
            [
                expansions.take(ranges(starts.take(chunk), symbol_lengths.take(chunk)))
                for chunk in chunks
            ]
        )

    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    def _unfold(self, symbols: np.ndarray) -> np.ndarray:
        """Replace every nonterminal by its pair."""
        is_rule = symbols >= self.terminals
        expanded = np.repeat(symbols, 1 + is_rule)
        expanded[np.repeat(is_rule, 1 + is_rule)] = self.rules[
            symbols[is_rule] - self.terminals
        ].ravel()
        return expanded


def compress(
    token_ids: np.ndarray, terminals: int, max_rules: int = MAX_RULES
) -> Grammar:
    """Build a grammar for `token_ids`, which must be below `terminals`. Symbols use 16 bits if they fit, otherwise 32."""
    symbol_dtype, pair_dtype = (
        np.dtype(f"<u{size}")
        for size in ((2, 4) if terminals + max_rules < 1 << 16 else (4, 8))
    )
    sequence, rules, lengths = (
        token_ids.astype(symbol_dtype),
        np.zeros(0, pair_dtype),
        np.ones(terminals, np.int64),
    )
    rule_by_slot = np.full(1 << _SLOT_BITS, np.iinfo(symbol_dtype).max, symbol_dtype)
    rules_per_pass = _FIRST_PASS_RULES
    while len(rules) < max_rules and len(sequence) > _MIN_PAIR_FREQUENCY:
        pairs = np.ndarray(
            len(sequence) - 1, pair_dtype, sequence, strides=(symbol_dtype.itemsize,)
        ).copy()
        new_rules = _drop_colliding_pairs(
            _rank_pairs_by_frequency(pairs), rule_by_slot
        )[: min(rules_per_pass, max_rules - len(rules))]
        if not len(new_rules):
            break
        rule_by_slot[_hash_to_slots(new_rules)] = np.arange(
            len(rules), len(rules) + len(new_rules)
        )
        rules, lengths = np.append(rules, new_rules), np.append(
            lengths, lengths[new_rules.view(symbol_dtype)].reshape(-1, 2).sum(1)
        )
        sequence = _replace_pairs(sequence, pairs, rules, rule_by_slot, terminals)
        rules_per_pass *= _GROWTH_PER_PASS

    span_lengths = [
        np.add.reduceat(
            lengths.take(chunk), np.arange(0, len(chunk), SYMBOLS_PER_INDEX_ENTRY)
        )
        for chunk in _split_into_chunks(sequence)
    ]
    index_offsets = lengths_to_offsets(np.concatenate(span_lengths))
    return Grammar(
        terminals,
        rules.view(symbol_dtype).reshape(-1, 2),
        lengths[terminals:],
        sequence,
        index_offsets,
    )


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    """Split `values` into chunks to bound memory: NumPy's 64-bit indices for a whole shard would take many times its size."""
    return np.split(values, range(_CHUNK_SIZE, len(values), _CHUNK_SIZE))


def _rank_pairs_by_frequency(pairs: np.ndarray) -> np.ndarray:
    """Return the distinct pairs that occur at least `_MIN_PAIR_FREQUENCY` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    window_first = sorted_pairs[: 1 - _MIN_PAIR_FREQUENCY]
    window_last = sorted_pairs[_MIN_PAIR_FREQUENCY - 1 :]
    run_starts = np.flatnonzero(
        run_start_mask(window_first) & (window_first == window_last)
    )
    frequent_pairs = sorted_pairs[run_starts]
    counts = np.searchsorted(sorted_pairs, frequent_pairs, "right") - run_starts
    return frequent_pairs[np.argsort(-counts, kind="stable")]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    """Map pairs to slots in the rule lookup table using multiplicative hashing."""
    bits = 8 * pairs.itemsize
    return (
        pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits)
    ) >> bits - _SLOT_BITS


def _drop_colliding_pairs(pairs: np.ndarray, rule_by_slot: np.ndarray) -> np.ndarray:
    """Drop the few pairs that collide with an existing rule or a more frequent pair, since a slot holds only one rule."""
    slots, first_idx = np.unique(_hash_to_slots(pairs), return_index=True)
    return pairs[
        np.sort(first_idx[rule_by_slot[slots] == np.iinfo(rule_by_slot.dtype).max])
    ]


def _replace_pairs(
    sequence: np.ndarray,
    pairs: np.ndarray,
    rules: np.ndarray,
    rule_by_slot: np.ndarray,
    terminals: int,
) -> np.ndarray:
    """Replace each pair whose rule id is lower than those of overlapping pairs; in a run, replace every other pair."""
    no_rule = np.iinfo(sequence.dtype).max
    padded = np.full(len(pairs) + 2, no_rule, sequence.dtype)
    prev_ids = padded[:-2]
    rule_ids = padded[1:-1]
    next_ids = padded[2:]
    for start in range(0, len(pairs), _CHUNK_SIZE):
        chunk = pairs[start : start + _CHUNK_SIZE]
        candidates = rule_by_slot.take(_hash_to_slots(chunk))
        rule_ids[start : start + _CHUNK_SIZE] = candidates | -(
            rules.take(candidates, mode="clip") != chunk
        ).astype(rule_ids.dtype)

    should_replace = (rule_ids < prev_ids) & (rule_ids < next_ids)
    should_replace[::2] = (
        (rule_ids <= prev_ids) & (rule_ids <= next_ids) & (rule_ids != no_rule)
    )[::2]
    positions = np.flatnonzero(should_replace)
    sequence[positions] = terminals + rule_ids[positions]
    return np.concatenate(
        list(
            map(
                np.compress,
                _split_into_chunks(np.append(True, ~should_replace)),
                _split_into_chunks(sequence),
            )
        )
    )
