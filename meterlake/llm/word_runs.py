"""Exact matching of word n-grams between texts and a set of items."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from meterlake.llm.arrays import ranges
from meterlake.llm.latent_index import TERM_BITS
from meterlake.llm.words import WordHashes

# An n-gram is informative if its weight is at least this fraction of n average words of its item. Stock phrases fall below.
_MIN_WEIGHT_SHARE = 0.5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class RunIndex:
    """Sorted `hashes` of all informative n-grams of `length` words, each with its `item` and `start` position.

    `sieve` is a prefilter on the leading hash bits, which lets most n-grams of a text skip the binary search.
    """

    length: int
    hashes: np.ndarray
    item: np.ndarray
    start: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, items: WordHashes, term_weights: np.ndarray, length: int) -> "RunIndex":
        """Build the index. A term's weight counts once per n-gram, so a sequence of zeros is not informative."""
        word_counts = np.diff(items.offsets)
        positions = ranges(items.offsets[:-1], np.maximum(word_counts - length + 1, 0))
        terms = items.hashes >> 64 - TERM_BITS
        ngrams = np.sort(terms[positions[:, None] + np.arange(length)])
        ngram_weights = term_weights[ngrams[:, 0]] + (
            term_weights[ngrams[:, 1:]] * (ngrams[:, 1:] != ngrams[:, :-1])
        ).sum(1)
        item_weights = np.diff(
            np.concatenate([[0], np.cumsum(term_weights[terms], dtype=np.float64)])[
                items.offsets
            ]
        )
        item_ids, _ = _locate_positions(items, positions)
        positions = positions[
            ngram_weights
            >= _MIN_WEIGHT_SHARE
            * length
            * item_weights[item_ids]
            / word_counts[item_ids]
        ]

        hashes = _hash_ngrams(items.hashes, length)[positions]
        order = np.argsort(hashes, kind="stable")
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> 64 - _PREFILTER_BITS] = True
        return cls(
            length,
            hashes[order],
            *_locate_positions(items, positions[order]),
            prefilter
        )

    def shared_with(self, texts: WordHashes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, word offset in text, item index, word offset in item) for every shared n-gram."""
        hashes = _hash_ngrams(texts.hashes, self.length)
        positions = np.flatnonzero(self.sieve[hashes >> 64 - _PREFILTER_BITS])
        lower_bounds, upper_bounds = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        text_ids, text_starts = _locate_positions(texts, positions)
        is_match = (lower_bounds < upper_bounds) & (
            positions + self.length <= texts.offsets[text_ids + 1]
        )
        for text_id, text_start, low, high in np.stack(
            [text_ids, text_starts, lower_bounds, upper_bounds], axis=1
        )[is_match].tolist():
            for item_id, item_start in zip(
                self.item[low:high].tolist(), self.start[low:high].tolist()
            ):
                yield text_id, text_start, item_id, item_start


def _hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of `length` words starting at each position."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _locate_positions(
    words: WordHashes, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map flat word `positions` to text indices and offsets within those texts."""
    text_ids = np.searchsorted(words.offsets, positions, "right") - 1
    return text_ids, positions - words.offsets[text_ids]
