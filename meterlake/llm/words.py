"""Vectorised tokenisation and word hashing, ignoring case and punctuation.

A word is a sequence of letters, digits and combining marks. Ideographs and kana are written without
spaces, so each character counts as a word.
"""

import unicodedata
from typing import NamedTuple

import numpy as np

from meterlake.llm.arrays import LOW_BYTE_MASKS, PackedTexts, sliding_uint64, hash_spans

_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)


class WordHashes(NamedTuple):
    """The words of text `i` are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: PackedTexts) -> WordHashes:
    normalized, starts, lengths = _find_words(texts)
    return WordHashes(
        hash_spans(normalized, starts, lengths), np.searchsorted(starts, texts.offsets)
    )


def hash_stems_and_words(texts: PackedTexts, stem_bytes: int) -> WordHashes:
    """Return two hashes per word: its stem (the first `stem_bytes`, shared by inflected forms) and the full word."""
    normalized, starts, lengths = _find_words(texts)
    stem_hashes, word_hashes = (
        hash_spans(normalized, starts, span_lengths)
        for span_lengths in (np.minimum(lengths, stem_bytes), lengths)
    )
    return WordHashes(
        np.stack([~stem_hashes, word_hashes], axis=1).ravel(),
        2 * np.searchsorted(starts, texts.offsets),
    )


def _find_words(texts: PackedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised bytes and the start offset and length of each word."""
    normalized, breaks = _normalize_bytes(texts.data)
    in_word = np.concatenate([[False], normalized != 0, [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    is_boundary[breaks] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return normalized, starts, np.flatnonzero(is_boundary & in_word[:-1]) - starts


def _normalize_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes with separators zeroed, and the offsets of word boundaries with no separator."""
    normalized = np.frombuffer(
        bytearray(data).translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    char_starts = np.flatnonzero(data >= 0xC0)
    widths = np.minimum(
        2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0),
        len(data) - char_starts,
    )
    encoded = sliding_uint64(data)[char_starts] & LOW_BYTE_MASKS[widths]
    unique_chars = np.unique(encoded)
    lookup = np.array(
        [_normalize_character(value) for value in unique_chars.tolist()], np.uint64
    ).reshape(-1, 2)
    replacement, standalone_flags = lookup[np.searchsorted(unique_chars, encoded)].T

    changed = np.flatnonzero(replacement != encoded)
    for byte_idx in range(4):
        changed = changed[widths[changed] > byte_idx]
        normalized[char_starts[changed] + byte_idx] = (
            replacement[changed] >> 8 * byte_idx
        ).astype(np.uint8)
    is_standalone = standalone_flags != 0
    return normalized, np.concatenate(
        [char_starts[is_standalone], char_starts[is_standalone] + widths[is_standalone]]
    )


def _normalize_character(encoded: int) -> tuple[int, bool]:
    """Return a same-width replacement for a multi-byte character, and whether it is a standalone word."""
    original = encoded.to_bytes(4, "little").rstrip(b"\0")
    character = original.decode(errors="replace")[0]
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return 0, False
    lower = character.lower().encode()
    is_standalone = category == "Lo" and unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA")
    )
    return (
        int.from_bytes(lower, "little") if len(lower) == len(original) else encoded
    ), is_standalone
