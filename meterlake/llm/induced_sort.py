"""Build the suffix array and longest common prefix (LCP) array of a shard by external-memory induced sorting.

Based on Nong, Zhang and Chan (SA-IS) and Bingmann, Fischer and Osipov (eSAIS). A suffix is L-type if it is larger
than the next suffix and S-type otherwise. An LMS (leftmost S-type) suffix, or "valley", is an S-type suffix preceded
by an L-type one. Given sorted LMS suffixes, an ascending bucket scan induces the order of the L-type suffixes and a
descending scan induces that of the S-type suffixes. Starting from unsorted LMS suffixes sorts the LMS substrings
instead. Naming these gives a reduced text of at most half the size, which is sorted recursively to order the LMS
suffixes.

Suffixes are stored in disk-backed queues as (symbol, position, LCP) tuples, where the LCP (the `COMMON` column) is
relative to the previous tuple. LCP values are induced along with the order and propagated up the recursion; the
text is compared directly only when the LCP of adjacent tuples cannot be induced. All arrays are paged, so memory
usage depends on the spill budget rather than the text length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterlake.llm.arrays import run_start_mask
from meterlake.llm.spill import BucketQueue, PagedArray, Spill, scatter, stable_argsort

SYMBOL, POSITION, COMMON = range(3)
_UNKNOWN = -1
_UP, _DOWN = 1, -1


def sorted_suffixes(
    spill: Spill, text: PagedArray, max_lcp: int
) -> Iterator[np.ndarray]:
    """Yield chunks of suffix tuples for the bytes in `text`, in descending order, with LCPs capped at `max_lcp`."""
    if text.size:
        counts = sum(np.bincount(chunk, minlength=256) for _, chunk in text.chunks())
        splitters = np.searchsorted(
            np.cumsum(counts), np.arange(0, text.size, spill.chunk_rows // 8), "right"
        )
        yield from _RecursionLevel(spill, text, splitters, 256, max_lcp).sort()


class _SweepChunk(NamedTuple):
    """Consecutive suffix tuples from a scan, with an induced flag and the preceding symbol for each."""

    tuples: np.ndarray
    induced: np.ndarray
    before: np.ndarray


class _RecursionLevel:
    """One SA-IS recursion level. Each splitter symbol has its own bucket; all other buckets are under a chunk."""

    def __init__(
        self,
        spill: Spill,
        text: PagedArray,
        splitters: np.ndarray,
        alphabet_size: int,
        max_lcp: int,
    ):
        self.spill = spill
        self.text = text
        self.max_common = max_lcp
        self.dtype = np.int32 if text.size < 1 << 30 else np.int64
        self.bounds = np.unique(
            np.concatenate([[0, alphabet_size], splitters, splitters + 1])
        ).astype(self.dtype)

    def sort(self) -> Iterator[np.ndarray]:
        unsorted_lms = BucketQueue(self.spill, self.bounds)
        seeds = BucketQueue(self.spill, self.bounds)
        lms_positions, lms_prefix_counts = self._find_valleys(unsorted_lms)
        prev_position = None
        for lms_indices, reduced_lcp in self._sort_valleys(
            unsorted_lms, lms_positions, lms_prefix_counts
        ):
            positions = lms_positions[lms_indices]
            known_lcp = np.minimum(
                lms_positions[lms_indices + reduced_lcp] - positions, self.max_common
            )
            neighbours = np.append(
                self.text.size if prev_position is None else prev_position,
                positions[:-1],
            )
            lcp = known_lcp + self._measure(
                neighbours + known_lcp,
                positions + known_lcp,
                self.max_common - known_lcp,
            )
            seeds.push(self._tuples(self.text[positions], positions, lcp))
            prev_position = positions[-1]
        lms_positions.discard()
        for chunk in self._induce(seeds, with_common=True):
            yield chunk.tuples

    def _find_valleys(self, seeds: BucketQueue) -> tuple[PagedArray, PagedArray]:
        """Enqueue LMS suffixes. Return their positions plus an end sentinel, and the LMS count before each offset."""
        lms_positions = PagedArray(self.spill, self.dtype)
        lms_prefix_counts = PagedArray(self.spill, self.dtype)
        run_starts = symbols = np.zeros(0, self.dtype)
        for offset, chunk in self.text.chunks():
            is_run_start = run_start_mask(chunk)
            is_run_start[0] = not len(symbols) or chunk[0] != symbols[-1]
            run_starts = np.append(
                run_starts[-2:], offset + np.flatnonzero(is_run_start)
            )
            symbols = np.append(symbols[-2:], chunk[is_run_start])
            lms_runs = 1 + np.flatnonzero(
                (symbols[:-2] > symbols[1:-1]) & (symbols[1:-1] < symbols[2:])
            )
            positions = run_starts[lms_runs]
            increments = np.bincount(
                np.maximum(positions + 1 - offset, 0), minlength=len(chunk)
            )
            lms_prefix_counts.append(lms_positions.size + np.cumsum(increments))
            lms_positions.append(positions)
            order = stable_argsort(symbols[lms_runs])
            seeds.push(self._tuples(symbols[lms_runs[order]], positions[order]))
        lms_positions.append(np.array([self.text.size]))
        return lms_positions, lms_prefix_counts

    def _sort_valleys(
        self,
        unsorted_lms: BucketQueue,
        lms_positions: PagedArray,
        lms_prefix_counts: PagedArray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield LMS indices in descending suffix order, with their LCPs measured in whole LMS substrings."""
        lms_count = lms_positions.size - 1
        substring_order = PagedArray(self.spill, self.dtype)
        for suffixes, is_s_type, prev_symbols in self._induce(
            unsorted_lms, with_common=False
        ):
            substring_order.append(
                lms_prefix_counts[
                    suffixes[:, POSITION][
                        is_s_type & (prev_symbols > suffixes[:, SYMBOL])
                    ]
                ]
            )
        lms_prefix_counts.discard()

        splitters: list[int] = []
        reduced_text = scatter(
            self.spill,
            lms_count,
            self.dtype,
            self._name_stretches(substring_order, lms_positions, splitters),
        )
        all_distinct = not lms_count or splitters[-1] == 0
        if all_distinct:
            yield from (
                (lms_indices, np.zeros_like(lms_indices))
                for _, lms_indices in substring_order.chunks()
            )
        substring_order.discard()
        if not all_distinct:
            # Each LMS substring has at least two symbols not shared with the next, so the LCP cap can be halved.
            next_level = _RecursionLevel(
                self.spill,
                reduced_text,
                np.array(splitters),
                lms_count,
                (self.max_common + 1) // 2,
            )
            yield from (
                (suffixes[:, POSITION], suffixes[:, COMMON])
                for suffixes in next_level.sort()
            )
        reduced_text.discard()

    def _name_stretches(
        self,
        substring_order: PagedArray,
        lms_positions: PagedArray,
        splitters: list[int],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Name distinct LMS substrings with descending integers, appending each chunk's last name to `splitters`."""
        prev_name = substring_order.size
        prev_start = 0
        prev_length = 0
        for _, lms_indices in substring_order.chunks():
            starts = lms_positions[lms_indices]
            lengths = lms_positions[lms_indices + 1] - starts + 1
            lcp_limits = np.where(
                lengths == np.append(prev_length, lengths[:-1]), lengths, 0
            )
            names = prev_name - np.cumsum(
                self._measure(np.append(prev_start, starts[:-1]), starts, lcp_limits)
                < lengths
            )
            prev_name = names[-1]
            prev_start = starts[-1]
            prev_length = lengths[-1]
            splitters.append(prev_name)
            yield lms_indices, names.astype(self.dtype)

    def _induce(
        self, lms_queue: BucketQueue, with_common: bool
    ) -> Iterator[_SweepChunk]:
        """Induce all suffixes in descending order from LMS suffixes enqueued in descending order."""
        l_type_queue = BucketQueue(self.spill, self.bounds)
        for chunk in self._sweep(lms_queue, _UP, with_common):
            l_type_queue.push(chunk.tuples.compress(chunk.induced, axis=0))
        return self._sweep(l_type_queue, _DOWN, with_common)

    def _sweep(
        self, seeds: BucketQueue, direction: int, with_common: bool
    ) -> Iterator[_SweepChunk]:
        """Scan the buckets in `direction`, enqueuing each suffix's predecessor if it comes later in the scan."""
        queue = BucketQueue(self.spill, self.bounds)
        if direction == _UP:
            last = np.array([self.text.size - 1])
            queue.push(self._tuples(self.text[last], last))
        prev_position = self.text.size
        for bucket in range(len(self.bounds) - 1)[::direction]:
            low, high = self.bounds[bucket : bucket + 2]
            for suffixes, is_induced in self._bucket_in_order(
                queue, seeds, bucket, direction
            ):
                if with_common:
                    self._measure_unknown(suffixes, prev_position)
                    prev_position = suffixes[-1, POSITION]
                prev_symbols, should_induce = self._look_back(
                    suffixes, is_induced, direction
                )
                if high - low > 1:
                    should_induce &= (prev_symbols < low) | (prev_symbols >= high)
                queue.push(
                    self._predecessors(
                        suffixes,
                        prev_symbols,
                        np.flatnonzero(should_induce),
                        with_common,
                    )
                )
                yield _SweepChunk(suffixes, is_induced, prev_symbols)

    def _bucket_in_order(
        self, queue: BucketQueue, seeds: BucketQueue, bucket: int, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each symbol's induced suffixes, then its seeds. Stream single-symbol buckets, which are unbounded."""
        queued_pages, seed_pages = queue.drain(bucket), map(
            _reverse_suffix_tuples, seeds.drain(bucket, newest_first=True)
        )
        low, high = self.bounds[bucket : bucket + 2]
        if high - low == 1:
            yield from (
                (suffixes, np.ones(len(suffixes), bool)) for suffixes in queued_pages
            )
            yield from (
                (suffixes, np.zeros(len(suffixes), bool)) for suffixes in seed_pages
            )
        elif pages := [*(queued_pages := list(queued_pages)), *seed_pages]:
            suffixes = np.concatenate(pages)
            yield self._settle(
                suffixes,
                np.arange(len(suffixes)) < sum(map(len, queued_pages)),
                low,
                high,
                direction,
            )

    def _settle(
        self,
        suffixes: np.ndarray,
        is_induced: np.ndarray,
        low: int,
        high: int,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-symbol bucket in memory, including chains of suffixes induced within the same bucket."""
        queued, chained, seed = range(3)
        batches = [suffixes]
        kinds = [np.where(is_induced, queued, seed)]
        sources = [np.arange(len(suffixes))]
        offset = 0
        while len(frontier := batches[-1]):
            prev_symbols, should_induce = self._look_back(
                frontier, kinds[-1] != seed, direction
            )
            rows = np.flatnonzero(
                should_induce & (prev_symbols >= low) & (prev_symbols < high)
            )
            batches.append(
                self._tuples(prev_symbols[rows], frontier[:, POSITION][rows] - 1)
            )
            kinds.append(np.full(len(rows), chained))
            sources.append(offset + rows)
            offset += len(frontier)
        suffixes = np.concatenate(batches)
        kind = np.concatenate(kinds)
        source = np.concatenate(sources)

        sort_keys = direction * 3 * suffixes[:, SYMBOL].astype(np.int64) + kind
        order = stable_argsort(sort_keys)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        # Break ties between chained suffixes with the same symbol by the inducing suffix's rank, using prefix doubling.
        slots = np.flatnonzero(kind[order] == chained)
        is_group_start = run_start_mask(sort_keys[order[slots]])
        while not is_group_start.all():
            tied = order[slots]
            rank[tied] = np.maximum.accumulate(slots * is_group_start)
            order[slots] = tied = tied[np.lexsort((rank[source[tied]], rank[tied]))]
            is_group_start = run_start_mask(rank[tied], rank[source[tied]])
            source[tied] = source[source[tied]]

        suffixes = suffixes.take(order, axis=0)
        suffixes[:, COMMON][run_start_mask(sort_keys[order])] = _UNKNOWN
        suffixes[:, COMMON][run_start_mask(suffixes[:, SYMBOL])] = 0
        return suffixes, kind[order] != seed

    def _look_back(
        self, suffixes: np.ndarray, is_induced: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's preceding symbol and a mask of the predecessors that this scan induces."""
        positions = suffixes[:, POSITION]
        prev_symbols = self.text[np.maximum(positions - 1, 0)]
        symbol_delta = (
            prev_symbols - suffixes[:, SYMBOL]
            if direction == _UP
            else suffixes[:, SYMBOL] - prev_symbols
        )
        return prev_symbols, (symbol_delta + is_induced > 0) & (positions > 0)

    def _predecessors(
        self,
        suffixes: np.ndarray,
        prev_symbols: np.ndarray,
        rows: np.ndarray,
        with_common: bool,
    ) -> np.ndarray:
        """Build predecessor tuples for `rows`. For equal symbols, the LCP is 1 + the minimum LCP between their rows."""
        rows = rows[stable_argsort(prev_symbols[rows])]
        symbols, lcp = prev_symbols[rows], _UNKNOWN
        if with_common and len(rows):
            is_new_symbol = run_start_mask(symbols)
            range_starts = np.where(is_new_symbol, rows, np.append(0, rows[:-1] + 1))
            lcp = np.minimum(
                _range_minima(suffixes[:, COMMON], range_starts, rows) + 1,
                self.max_common,
            )
            lcp[is_new_symbol] = _UNKNOWN
        return self._tuples(symbols, suffixes[:, POSITION][rows] - 1, lcp)

    def _measure_unknown(self, suffixes: np.ndarray, prev_position: int) -> None:
        suffixes[0, COMMON] = _UNKNOWN
        rows = np.flatnonzero(suffixes[:, COMMON] == _UNKNOWN)
        neighbours = np.append(prev_position, suffixes[rows[1:] - 1, POSITION])
        suffixes[rows, COMMON] = self._measure(
            neighbours, suffixes[rows, POSITION], self.max_common
        )

    def _measure(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCPs of the suffixes at `a` and `b`, capped at `limit`, by comparing blocks of doubling width."""
        last = self.text.size - 1
        limit = np.minimum(limit, last + 1 - np.maximum(a, b))
        lcp = np.zeros(len(a), np.int64)
        rows, width = np.flatnonzero(limit > 0), 4
        while len(rows):
            offsets = lcp[rows] + np.arange(width)[:, None]
            matches = (
                self.text[np.minimum(a[rows] + offsets, last)]
                == self.text[np.minimum(b[rows] + offsets, last)]
            )
            for i in range(1, width):
                matches[i] &= matches[i - 1]
            lcp[rows] += matches.sum(0, dtype=np.uint8)
            rows = rows[matches[-1] & (lcp[rows] < limit[rows])]
            width = min(2 * width, 32)
        return np.minimum(lcp, limit)

    def _tuples(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray | int = _UNKNOWN,
    ) -> np.ndarray:
        suffixes = np.empty((len(positions), 3), self.dtype)
        suffixes[:, SYMBOL], suffixes[:, POSITION], suffixes[:, COMMON] = (
            symbols,
            positions,
            lcp,
        )
        return suffixes


def _reverse_suffix_tuples(suffixes: np.ndarray) -> np.ndarray:
    """Reverse the suffix tuples, shifting the LCP values so each remains relative to the previous tuple."""
    reversed_suffixes = suffixes.take(np.arange(len(suffixes))[::-1], axis=0)
    reversed_suffixes[:, COMMON] = np.append(_UNKNOWN, suffixes[:0:-1, COMMON])
    return reversed_suffixes


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:end + 1]` for each range, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )
