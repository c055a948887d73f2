"""Storage for a corpus as a single stream of token IDs, in grammar-compressed shards with random access.

A store is a directory of two Parquet tables, each committed atomically by Spark's writer:

- `shards` has one row per shard: the shard ID, `n_ids`, its `doc_ids` and their `doc_lengths`, and the
  fields of its Re-Pair grammar (see `Grammar.to_fields`).
- `index` has one row per shard with its `start` offset in the stream. It is written last.
"""

import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.arrays import (
    as_packed_texts,
    lengths_to_offsets,
    release_memory,
    releasing_memory,
    small_batches,
)
from meterlake.llm.repair import Grammar, compress
from meterlake.llm.tokenizing import Encoder, supports_wordwise_encoding
from meterlake.operators.ranking import with_running_total
from meterlake.sources.scratch import LARGE_ROW_WRITE_OPTIONS

SHARD_BYTES = 8 << 20
# Each task caches token IDs per word, so larger tasks do less work per byte.
DOCS_PER_TASK = 64_000

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
    | {"terminals": pa.int64(), "symbol_bytes": pa.int64()}
    | dict.fromkeys(["rules", "lengths", "sequence", "marks"], pa.binary())
)
_INDEX_SCHEMA = "shard long, n_ids long, start long"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def stored_order() -> list[Column]:
    """Return sort keys for `order` that preserve the row order of a table's source files."""
    return [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


class TokenStore:
    """A token store in the directory `path`, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        order: Sequence[Column] | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> "TokenStore":
        """Tokenize the full `text` of every row of `docs`, append `end_id` to each, and write the store.

        Rows are sorted by `order` (default: `doc_id`, nulls first), with ties broken by a hash of the text.
        Duplicate rows are all written. Null or empty text yields only `end_id`, and invalid UTF-8 is replaced with
        U+FFFD. A shard is filled with whole documents until it has `shard_bytes` of text. Other columns are ignored.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        new_encoder = partial(
            Encoder, tokenizer_json, supports_wordwise_encoding(tokenizer_json)
        )
        sort_keys = {
            f"key_{i}": key
            for i, key in enumerate([*(order or [F.col("doc_id")]), F.xxhash64("text")])
        }
        text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
        n_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            -(-docs.count() // DOCS_PER_TASK),
        )
        encode = partial(
            _encode_shards,
            new_encoder=new_encoder,
            end_id=end_id,
            shard_bytes=shard_bytes,
        )
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"),
            "text",
            *(key.alias(name) for name, key in sort_keys.items()),
        )
        sorted_docs = keyed_docs.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shards = sorted_docs.select("doc_id", text.alias("text")).mapInArrow(
            encode, from_arrow_schema(_SHARD_SCHEMA)
        )
        with small_batches(self._spark):
            # Write one row group per shard so that readers fetch only the shards they need.
            shards.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
                f"{self._path}/shards"
            )
        end_offsets = with_running_total(
            self.shards().select("shard", "n_ids"), "end", F.col("n_ids"), [], ["shard"]
        )
        index = end_offsets.select(
            "shard", "n_ids", (F.col("end") - F.col("n_ids")).alias("start")
        )
        index.write.parquet(f"{self._path}/index")
        return self

    def shards(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{self._path}/shards"
        )

    def index(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._path}/index")

    def documents(self, with_ids: bool = False) -> DataFrame:
        """Decode each document into `doc_id`, stream offset `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

        The checksum is computed over the token IDs as little-endian unsigned 32-bit integers.
        """
        schema = (
            "shard long, doc_id long, offset long, n_tokens long, ids_crc32 long"
            + with_ids * ", ids array<long>"
        )
        decoded = self.shards().mapInArrow(
            partial(_decode_documents, with_ids=with_ids), schema
        )
        return decoded.join(self.index(), "shard").select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            *decoded.columns[3:],
        )

    def ids_between(self, start: int, end: int) -> DataFrame:
        """Return the token IDs at stream offsets `[start, end)`, as one row (`start`, `ids`) per overlapping shard.

        Only those shards are read, and only the symbols that cover the range are expanded.
        """
        overlapping = self.index().where(
            F.greatest("start", F.lit(start))
            < F.least(F.expr("start + n_ids"), F.lit(end))
        )
        min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
        shards = (
            self.shards()
            .where(F.col("shard").between(min_shard, max_shard))
            .join(overlapping.drop("n_ids"), "shard")
        )
        return shards.mapInArrow(
            partial(_decode_range, start=start, end=end), "start long, ids array<long>"
        )


@releasing_memory
def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    new_encoder: Callable[[], Encoder],
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's documents into shards.

    The input is range-partitioned, so shard IDs built from the partition ID and a local counter are globally ordered.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for shard_id, batch in enumerate(
        _rebatch_by_shard(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        encoder = encoder or new_encoder()
        yield _encode_shard(shard_id, batch, encoder, end_id)
        release_memory()


def _encode_shard(
    shard_id: int, batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    release_memory()
    ids = np.insert(ids, offsets[1:], end_id)
    grammar = compress(ids, max(encoder.vocabulary_size, int(ids.max()) + 1))
    doc_fields = {
        "doc_ids": batch["doc_id"].to_pylist(),
        "doc_lengths": np.diff(offsets) + 1,
    }
    shard = {"shard": shard_id, "n_ids": len(ids)} | doc_fields | grammar.to_fields()
    return pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, remaining_bytes = [], shard_bytes
    for batch in batches:
        while len(batch):
            # Count one extra byte per document so that empty documents also count toward the shard size.
            cumulative_bytes = as_packed_texts(batch["text"]).offsets[1:] + np.arange(
                1, len(batch) + 1
            )
            n_rows = min(
                len(batch), np.searchsorted(cumulative_bytes, remaining_bytes) + 1
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield _drain_batches(pending)
                remaining_bytes = shard_bytes
    if pending:
        yield _drain_batches(pending)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate `batches` and clear the list, so that the texts are not held in memory twice."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


@releasing_memory
def _decode_documents(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        ids, offsets = Grammar.from_fields(shard).expand(), lengths_to_offsets(
            shard["doc_lengths"]
        )
        columns = {
            "shard": np.full(len(offsets) - 1, shard["shard"]),
            "doc_id": pa.array(shard["doc_ids"], pa.int64()),
            "offset": offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
        yield pa.record_batch(columns)


def _decode_range(
    batches: Iterator[pa.RecordBatch], start: int, end: int
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        overlap_start = max(start, shard["start"])
        overlap_end = min(end, shard["start"] + shard["n_ids"])
        ids = Grammar.from_fields(shard).extract(
            overlap_start - shard["start"], overlap_end - overlap_start
        )
        yield pa.record_batch({"start": [overlap_start], "ids": [ids.astype(np.int64)]})
