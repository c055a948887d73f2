"""Test suffix and LCP arrays against Python's built-in sort, including texts far larger than the memory budget."""

import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest

from meterlake.llm.induced_sort import COMMON, POSITION, sorted_suffixes
from meterlake.llm.spill import BucketQueue, PagedArray, Spill
from tests.llm.corpus import generate_text


def make_fibonacci_word(steps):
    previous, current = b"b", b"a"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


def assert_suffix_and_lcp_arrays(text, spill, cap):
    chunks = sorted_suffixes(
        spill, PagedArray(spill, np.uint8, [np.frombuffer(text, np.uint8)]), cap
    )
    actual = [
        (row[POSITION], row[COMMON]) for chunk in chunks for row in chunk.tolist()
    ]
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_array = [
        len(commonprefix([text[a : a + cap], text[b : b + cap]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert actual == list(zip(suffix_array, lcp_array))


@pytest.mark.parametrize("memory_bytes", [1 << 12, 1 << 18, 1 << 26])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"a" * 300,
        b"ab" * 200,
        bytes(range(256)),
        bytes(range(256))[::-1] * 2,
        make_fibonacci_word(13),
    ],
    ids=len,
)
def test_patterned_texts(tmp_path, text, memory_bytes):
    with Spill(tmp_path.as_uri(), memory_bytes) as spill:
        assert_suffix_and_lcp_arrays(text, spill, cap=100)


@pytest.mark.parametrize("seed", range(40))
def test_random_texts_with_repeats(tmp_path, seed):
    rng = random.Random(seed)
    text = bytes(
        rng.choices(
            rng.choice([b"ab", b"abc", b"\0 etaoin\xff"]), k=rng.choice([2, 9, 60, 400])
        )
    )
    text += text[: rng.randrange(len(text))] * rng.randrange(3)
    with Spill(tmp_path.as_uri(), rng.choice([1 << 15, 1 << 18, 1 << 26])) as spill:
        assert_suffix_and_lcp_arrays(text, spill, cap=rng.choice([1, 5, 1000]))


def test_text_exceeding_memory_spills_to_disk_and_cleans_up(tmp_path):
    text = (
        generate_text(1, 900) + generate_text(2, 500) + generate_text(1, 600)
    ).encode()
    with Spill(tmp_path.as_uri(), memory_bytes=len(text) // 3) as spill:
        assert_suffix_and_lcp_arrays(text, spill, cap=400)
        assert spill.bytes_written > 10 * len(text)
    assert not list(tmp_path.iterdir())


def test_peak_memory_stays_below_half_of_output_size(tmp_path):
    text = np.random.default_rng(0).integers(97, 101, 1 << 20, np.uint8)
    with Spill(tmp_path.as_uri(), memory_bytes=1 << 19) as spill:
        spill.chunk_rows = 1 << 13
        paged_text = PagedArray(spill, np.uint8, [text])
        tracemalloc.start()
        output_bytes = sum(
            chunk.nbytes for chunk in sorted_suffixes(spill, paged_text, 400)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert peak_bytes < output_bytes / 2


def test_queue_is_fifo_within_each_bucket(tmp_path):
    with Spill(tmp_path.as_uri(), memory_bytes=256) as spill:
        queue = BucketQueue(spill, np.array([0, 5, 9]))
        for step in range(50):
            queue.push(np.array([[1, step], [7, step]]))
        assert [
            np.concatenate(list(queue.drain(bucket)))[:, 1].tolist()
            for bucket in (0, 1)
        ] == [list(range(50))] * 2
