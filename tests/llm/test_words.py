"""Vectorised word hashing tests against a reference regex tokenizer."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.arrays import as_packed_texts, iter_text_slices
from meterlake.llm.words import hash_words

WORD_PATTERN = regex.compile(r"[漢字か]|[[\p{L}\p{M}\p{N}]--[漢字か]]+", regex.VERSION1)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAb1 .,\n_éÉжЖ—“漢字か😀́", max_size=40)
        | st.text("ab", min_size=7, max_size=26),
        max_size=6,
    )
)
def test_hashes_match_iff_lowercased_words_match(texts):
    expected = [WORD_PATTERN.findall(text.lower()) for text in texts]
    actual = hash_words(as_packed_texts(pa.array(texts, pa.string())))
    assert (actual.offsets[1:] - actual.offsets[:-1]).tolist() == list(
        map(len, expected)
    )
    words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_hash_words_tolerates_invalid_utf8():
    # The input is deliberately malformed.
    actual = hash_words(
        as_packed_texts(pa.array([b"one \xff\xfe    two", b"three \xe2"]))
    )
    assert actual.offsets.tolist() == [0, 2, 3]


def test_slices_cover_all_texts_without_splitting_them():
    texts = [b"", b"a" * 50, b"b", b"", b"cc", b"d" * 9]
    slices = list(iter_text_slices(pa.array(texts)[1:], slice_bytes=10))
    assert [(row_slice.start, row_slice.stop) for row_slice, _ in slices] == [
        (0, 1),
        (1, 4),
        (4, 5),
    ]
    assert b"".join(chunk.data.tobytes() for _, chunk in slices) == b"".join(texts)
