"""Batch tokenization with a word cache, so that each distinct word is tokenized once per task.

This is exact for tokenizers that drop whitespace, never use context across it, and split trailing punctuation
from words. The tokenizer's JSON config determines whether it qualifies; other tokenizers receive whole texts.
"""

import json
import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm.arrays import as_packed_texts, iter_bounded_slices, hash_spans

REMEMBERED_WORDS = 2_000_000

# Splitting a text and dictionary-encoding its words takes more than ten times its size in memory.
_BYTES_PER_CHUNK = 1 << 20
_WORDS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())
_PUNCTUATION = '.,;:!?)"#$%&*'
_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# Special tokens of this form are never split and never occur inside an alphabetic word.
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][\w|/]+[>\]]")
# Tokenizer steps that process each word independently, and those that split words as described above.
_WORD_LOCAL_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_WORD_SPLITTING_PRE_TOKENIZERS = (
    *({"type": name} for name in ("Whitespace", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str, word_by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `texts` and the offsets that delimit each text."""
        encode = (
            self._encode_words
            if self._word_by_word
            else partial(_tokenize, tokenize=self._apply_all_steps)
        )
        encoded = _RaggedArrayBuilder(np.uint32)
        for rows in iter_bounded_slices(
            as_packed_texts(texts).offsets, _BYTES_PER_CHUNK
        ):
            encoded.extend(*_values_and_offsets(encode(texts[rows])))
        return encoded.values, encoded.offsets

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        cache_indices = self._remember(parts.dictionary)
        part_tokens = self._known.ids.take(cache_indices[parts.indices.to_numpy()])
        word_tokens = pa.ListArray.from_arrays(
            part_tokens.offsets.to_numpy()[::2], part_tokens.values
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_lists.offsets), word_tokens.values
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, tokenizing and caching any misses."""
        if (
            len(self._known.words) > REMEMBERED_WORDS
            or self._known.ids.nbytes > 32 * REMEMBERED_WORDS
        ):
            self._known = _WordCache()
        cache_indices = self._known.find(words)
        misses = np.flatnonzero(cache_indices < 0)
        # Normalization and pre-tokenization leave lowercase ASCII words unchanged, so pass them directly to the model.
        is_lowercase = pc.match_substring_regex(
            words.take(misses), r"\A[a-z]+\z"
        ).to_numpy(zero_copy_only=False)
        lowercase = misses[is_lowercase]
        others = misses[~is_lowercase]
        ids = [
            _tokenize(words.take(lowercase), self._apply_model),
            _tokenize(words.take(others), self._apply_all_steps),
        ]
        ordered_misses = np.append(lowercase, others)
        cache_indices[ordered_misses] = self._known.add(
            words.take(ordered_misses), pa.concat_arrays(ids)
        )
        return cache_indices

    def _apply_all_steps(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _apply_model(self, words: list[str]) -> list[list[int]]:
        return [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, words)
        ]


class _RaggedArrayBuilder:
    """A ragged array whose flat buffers grow in place. Release any view of `values` or `offsets` before extending."""

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._values = bytearray()
        self._offsets = bytearray(8)

    @property
    def values(self) -> np.ndarray:
        return np.frombuffer(self._values, self._dtype)

    @property
    def offsets(self) -> np.ndarray:
        return np.frombuffer(self._offsets, np.int64)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (offsets[1:].astype(np.int64) + len(self.values)).data
        self._values += values.data


class _WordCache:
    """Cache of `words` and their token `ids`, indexed by sorted hashes. Uses a quarter of the memory of a dict."""

    def __init__(self):
        self._words = _RaggedArrayBuilder(np.uint8)
        self._ids = _RaggedArrayBuilder(np.uint32)
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)
        self.add(pa.array([""], pa.large_string()), pa.array([[]], _ID_LIST_TYPE))

    @property
    def words(self) -> pa.Array:
        offsets = self._words.offsets
        data = self._words.values
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )

    @property
    def ids(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self._ids.offsets, self._ids.values)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. Strings are compared to guard against hash collisions."""
        hashes = _hashes(words)
        cache_indices = np.empty(len(words), np.int32)
        order = np.argsort(hashes)
        cache_indices[order] = self._numbers.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        return np.where(
            pc.equal(self.words.take(cache_indices), words), cache_indices, -1
        )

    def add(self, words: pa.Array, ids: pa.Array) -> np.ndarray:
        hashes = _hashes(words)
        cache_indices = len(self.words) + np.arange(len(words))
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._numbers = np.insert(self._numbers, insert_positions, cache_indices[order])
        self._words.extend(*as_packed_texts(words))
        self._ids.extend(*_values_and_offsets(ids))
        return cache_indices


def _values_and_offsets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.values.to_numpy(), lists.offsets.to_numpy()


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = as_packed_texts(words)
    return hash_spans(np.pad(data, (0, 1)), offsets[:-1], np.diff(offsets))


def _tokenize(
    texts: pa.Array, tokenize: Callable[[list[str]], list[list[int]]]
) -> pa.Array:
    batches = (
        texts[start : start + _WORDS_PER_CALL]
        for start in range(0, len(texts) + 1, _WORDS_PER_CALL)
    )
    return pa.concat_arrays(
        [
            pa.array(tokenize(np.asarray(batch).tolist()), _ID_LIST_TYPE)
            for batch in batches
        ]
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return two strings per word, splitting off trailing punctuation if it follows an ASCII letter or digit."""
    data, offsets = as_packed_texts(words)
    split_offsets = (
        offsets[:-1] + pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION)).to_numpy()
    )
    follows_alphanumeric = _ALPHANUMERIC[np.pad(data, (1, 0))[split_offsets]]
    part_offsets = np.repeat(offsets, 2)[1:]
    part_offsets[1::2] = np.where(follows_alphanumeric, split_offsets, offsets[1:])
    return pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(part_offsets), pa.py_buffer(data)
    )


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether this tokenizer gives the same IDs for a text encoded word by word as for the whole text."""
    config = json.loads(tokenizer_json)
    normalizers = _flatten_stage(config["normalizer"])
    pre_tokenizers = _flatten_stage(config["pre_tokenizer"])
    return (
        bool(pre_tokenizers)
        and _matches_any(pre_tokenizers[0], _WORD_SPLITTING_PRE_TOKENIZERS)
        and all(
            _matches_any(step, _WORD_LOCAL_NORMALIZERS)
            for step in normalizers + pre_tokenizers[1:]
        )
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _flatten_stage(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return stage.get("normalizers") or stage.get("pretokenizers") or []
    return [stage] if stage else []


def _matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(name) == value for name, value in spec.items()) for spec in specs
    )
