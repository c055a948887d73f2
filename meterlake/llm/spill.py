"""Task-local arrays and priority queues that spill to disk when they exceed a memory budget."""

from collections import OrderedDict, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count
from uuid import uuid4

import numpy as np

from meterlake.landing.parquet_files import resolve_filesystem


class Spill:
    """LRU cache of arrays, keyed by handle, that spills evicted arrays to a directory under `parent_uri`.

    The directory is created lazily and deleted when the `with` block exits. Its name is unique to each
    task attempt, so attempts cannot interfere with each other.
    """

    def __init__(self, parent_uri: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        # Rows processed per chunk. Each row needs a few hundred bytes of temporary arrays.
        self.chunk_rows = max(16, memory_bytes // 2048)
        self.bytes_written = 0
        self._parent_uri = parent_uri
        self._files = None
        self._folder = None
        self._held: OrderedDict[int, np.ndarray] = OrderedDict()
        self._held_bytes = 0
        self._written: dict[int, tuple[np.dtype, tuple[int, ...]]] = {}
        self._handles = count()

    def __enter__(self) -> "Spill":
        return self

    def __exit__(self, *error) -> None:
        if self._folder:
            self._files.delete_dir(self._folder)

    def put(self, array: np.ndarray) -> int:
        handle = next(self._handles)
        self._hold(handle, array)
        return handle

    def get(self, handle: int) -> np.ndarray:
        if handle not in self._held:
            dtype, shape = self._written[handle]
            with self._files.open_input_file(f"{self._folder}/{handle}") as file:
                self._hold(
                    handle, np.frombuffer(bytearray(file.read()), dtype).reshape(shape)
                )
        self._held.move_to_end(handle)
        return self._held[handle]

    def pop(self, handle: int) -> np.ndarray:
        array = self.get(handle)
        self.discard(handle)
        return array

    def discard(self, handle: int) -> None:
        if handle in self._held:
            self._held_bytes -= self._held.pop(handle).nbytes
        if self._written.pop(handle, None):
            self._files.delete_file(f"{self._folder}/{handle}")

    def _hold(self, handle: int, array: np.ndarray) -> None:
        while self._held and self._held_bytes + array.nbytes > self.memory_bytes:
            lru_handle, evicted = self._held.popitem(last=False)
            self._held_bytes -= evicted.nbytes
            if lru_handle not in self._written:
                self._write(lru_handle, evicted)
        self._held[handle] = array
        self._held_bytes += array.nbytes

    def _write(self, handle: int, array: np.ndarray) -> None:
        if not self._folder:
            self._files, parent = resolve_filesystem(self._parent_uri)
            self._folder = f"{parent}/{uuid4().hex}"
            self._files.create_dir(self._folder)
        with self._files.open_output_stream(f"{self._folder}/{handle}") as file:
            file.write(array.tobytes())
        self._written[handle] = array.dtype, array.shape
        self.bytes_written += array.nbytes


class PagedArray:
    """A write-once, paged 1-D array built from `chunks`. A batch of lookups reads each page at most once."""

    def __init__(self, spill: Spill, dtype: type, chunks: Iterable[np.ndarray] = ()):
        self.dtype, self.size = dtype, 0
        self._spill = spill
        self._page_rows = max(1, spill.memory_bytes // 8 // np.dtype(dtype).itemsize)
        self._pages: list[int] = []
        self._tail: list[np.ndarray] = []
        for chunk in chunks:
            self.append(chunk)

    def append(self, values: np.ndarray) -> None:
        """Append `values` to the array. All appends must happen before the first read."""
        while len(values):
            head, values = np.split(
                values, [self._page_rows - self.size % self._page_rows]
            )
            self._tail.append(head.astype(self.dtype))
            self.size += len(head)
            if self.size % self._page_rows == 0:
                self._close_page()

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        self._close_page()
        if len(self._pages) == 1:
            return self._spill.get(self._pages[0]).take(indices)
        page_ids, page_offsets = np.divmod(indices.ravel(), self._page_rows)
        order = np.argsort(
            page_ids.astype(np.min_scalar_type(len(self._pages))), kind="stable"
        )
        values = np.empty(indices.size, self.dtype)
        for handle, selection in zip(
            self._pages, np.split(order, np.cumsum(np.bincount(page_ids)))
        ):
            if len(selection):
                values[selection] = self._spill.get(handle).take(
                    page_offsets[selection]
                )
        return values.reshape(indices.shape)

    def chunks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start index, values) for each chunk, in order."""
        self._close_page()
        for page_id, handle in enumerate(self._pages):
            page = self._spill.get(handle)
            for start in range(0, len(page), self._spill.chunk_rows):
                yield page_id * self._page_rows + start, page[
                    start : start + self._spill.chunk_rows
                ]

    def discard(self) -> None:
        for handle in self._pages:
            self._spill.discard(handle)

    def _close_page(self) -> None:
        if self._tail:
            self._pages.append(self._spill.put(np.concatenate(self._tail)))
            self._tail = []


class BucketQueue:
    """A disk-backed priority queue of integer tuples, whose first field is the priority.

    Bucket `i` holds priorities in `[bounds[i], bounds[i + 1])` in insertion order. The caller drains the buckets
    in ascending or descending order, and may push to the current or any remaining bucket while doing so.
    """

    def __init__(self, spill: Spill, bounds: np.ndarray):
        self._spill, self._bounds = spill, bounds
        self._pages: dict[int, deque[int]] = defaultdict(deque)
        self._tails: dict[int, list[np.ndarray]] = defaultdict(list)
        self._buffered_bytes = 0

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue `tuples`, which must be sorted by priority in ascending or descending order."""
        if not len(tuples):
            return
        step = 1 if tuples[0, 0] <= tuples[-1, 0] else -1
        ascending = tuples[::step]
        offsets = np.searchsorted(ascending[:, 0], self._bounds)
        nonempty_buckets = np.flatnonzero(np.diff(offsets)).tolist()
        offsets = offsets.tolist()
        for bucket in nonempty_buckets:
            self._tails[bucket].append(
                ascending[offsets[bucket] : offsets[bucket + 1]][::step]
            )
        self._buffered_bytes += tuples.nbytes
        if self._buffered_bytes > self._spill.memory_bytes // 4:
            for bucket in list(self._tails):
                self._close_pages(bucket)
            self._buffered_bytes = 0

    def drain(self, bucket: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Remove and yield a bucket's tuples page by page, including any pushed during iteration."""
        pages = self._pages[bucket]
        self._close_pages(bucket)
        while pages:
            yield self._spill.pop(pages.pop() if newest_first else pages.popleft())
            if not pages:
                self._close_pages(bucket)

    def _close_pages(self, bucket: int) -> None:
        if bucket in self._tails:
            tuples = np.concatenate(self._tails.pop(bucket))
            page_rows = self._spill.chunk_rows
            pages = (
                tuples[start : start + page_rows].copy()
                for start in range(0, len(tuples), page_rows)
            )
            self._pages[bucket].extend(map(self._spill.put, pages))


def scatter(
    spill: Spill,
    size: int,
    dtype: type,
    entries: Iterable[tuple[np.ndarray, np.ndarray]],
) -> PagedArray:
    """Scatter `entries` of (indices, values), given in any order, into a zero-initialized paged array."""
    bounds = np.append(np.arange(0, size, spill.chunk_rows), size)
    queue = BucketQueue(spill, bounds)
    for indices, values in entries:
        queue.push(
            np.stack([indices, values], axis=1).take(stable_argsort(indices), axis=0)
        )
    array = PagedArray(spill, dtype)
    for bucket, (start, end) in enumerate(zip(bounds, bounds[1:])):
        chunk = np.zeros(end - start, dtype)
        for tuples in queue.drain(bucket):
            chunk[tuples[:, 0] - start] = tuples[:, 1]
        array.append(chunk)
    return array


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using radix sort for a narrow key range and packed (key, index) values otherwise."""
    if not len(keys):
        return np.arange(0)
    keys = keys - keys.min()
    if (max_key := keys.max()) < 1 << 16:
        return np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )
