"""Task memory usage during execution and after completion. All texts and labels are synthetic."""

import platform
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from meterlake.llm import queries, suffix_dedup, toxicity
from meterlake.llm.arrays import BATCH_BYTES, releasing_memory
from meterlake.llm.repair import compress
from meterlake.llm.token_store import resolve_tokenizer_path
from meterlake.llm.tokenizing import Encoder
from meterlake.sources.scratch import materialize
from tests.llm.corpus import generate_text
from tests.llm.test_corpus_pipeline import write_input_tables


def test_pipeline_scores_toxicity_in_small_batches(spark, tmp_path, monkeypatch):
    @F.arrow_udf("double")
    def flag_oversized_batch(texts: pa.Array) -> pa.Array:
        return pa.array([float(texts.nbytes > 2 * BATCH_BYTES)] * len(texts))

    monkeypatch.setattr(
        toxicity.ToxicityModel, "score", lambda _, text: flag_oversized_batch(text)
    )
    docs = spark.range(1_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    filtered_df = corpus_pipeline.drop_toxic(
        spark,
        materialize(docs, "documents"),
        write_input_tables(spark, tmp_path, [], [], []),
    )
    assert filtered_df.count() == 1_000


def test_substring_dedup_scans_small_batches_and_removes_spans_without_python_udfs(
    spark, monkeypatch
):
    original_cut_segments = suffix_dedup._cut_segments
    reader_batch_sizes = []
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"

    def cut_segments_with_size_check(batches, **kwargs):
        for batch in batches:
            if batch.nbytes > 2 * BATCH_BYTES:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from original_cut_segments([batch], **kwargs)

    def materialize_spy(df, label):
        reader_batch_sizes.append(int(spark.conf.get(batch_size_key)))
        return materialize(df, label)

    monkeypatch.setattr(suffix_dedup, "_cut_segments", cut_segments_with_size_check)
    monkeypatch.setattr(suffix_dedup, "materialize", materialize_spy)
    docs = spark.range(600, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    original_batch_size = spark.conf.get(batch_size_key)
    result = suffix_dedup.remove_duplicate_substrings(materialize(docs, "documents"))
    assert (
        max(reader_batch_sizes) <= 64
        and spark.conf.get(batch_size_key) == original_batch_size
    )
    assert not re.search(
        "Arrow|Python|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    assert result.where("n_bytes = 10000 AND length(kept) = 0").count() == 600


def test_shard_encoding_splits_text_in_chunks_to_limit_memory():
    encoder = Encoder(
        Path(resolve_tokenizer_path(queries.TOKENIZER_FILE)).read_text(
            encoding="utf-8"
        ),
        word_by_word=True,
    )
    sample_texts = [generate_text(seed, 400) for seed in range(10)]
    texts = pa.array(sample_texts * 300)
    expected = np.tile(encoder.encode(pa.array(sample_texts))[0], 300)
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    cache_words = encoder._remember
    encoder._remember = lambda words: allocated_bytes.append(
        pa.total_allocated_bytes() - baseline_bytes
    ) or cache_words(words)
    assert np.array_equal(encoder.encode(texts)[0], expected)
    assert max(allocated_bytes) < texts.nbytes / 2


def test_shard_compression_peak_memory_is_under_five_times_input_size():
    ids = np.random.default_rng(0).integers(0, 49_000, 2_000_000, np.uint32)
    ids[:500_000] = np.tile(ids[:1_000], 500)
    tracemalloc.start()
    try:
        grammar = compress(ids, 49_000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(grammar.expand(), ids) and np.array_equal(
        grammar.extract(1_999_000, 1_000), ids[-1_000:]
    )
    assert peak < 5 * ids.nbytes


def test_completed_task_releases_worker_memory():
    def get_resident_bytes():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            << 10
        )

    @releasing_memory
    def run_task(retained_arrays):
        arrays = [np.ones(8_000) for _ in range(2_000)]
        # Objects that outlive a task fragment the heap, so the allocator cannot release freed memory automatically.
        retained_arrays += arrays[49::50]
        yield get_resident_bytes()

    if platform.libc_ver()[0] == "glibc":
        retained_arrays = []
        (rss_during_task,) = run_task(retained_arrays)
        assert rss_during_task - get_resident_bytes() > 100 << 20
