"""Finding benchmark items in a corpus, word for word or paraphrased, by latent semantic retrieval.

Passages of the benchmark are the queries, and every passage of every document is scored against them by cosine
in a latent space. A candidate is then checked on the words themselves: the longest common subsequence, in which
each word counts by its rarity, must cover most of the query, or a good part of it if the item's answer is near.

A document that quotes only part of an item can fall short of both the cosine and the cover. So all text is also
searched for long unbroken runs of an item's words, and one such run is a leak.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import floor_div, coalesce_zero
from meterlake.llm.arrays import (
    as_packed_texts,
    releasing_memory,
    small_batches,
    iter_text_slices,
    encode_utf8,
)
from meterlake.llm.copies import document_key, unique_column_name
from meterlake.llm.latent_index import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    TERM_BITS,
    Passages,
    TermSpace,
    split_passages,
    compute_idf,
    randomised_svd,
)
from meterlake.llm.word_runs import RunIndex
from meterlake.llm.words import WordHashes, hash_words
from meterlake.operators.ranking import with_running_total
from meterlake.sources.scratch import materialize

# Items with fewer words than this would match by chance.
MIN_ITEM_WORDS = 5
# Number of trailing words used as the fallback answer for an item that has none.
CLOSING_WORDS = 4

# Each fitting task writes several megabytes of partial sums, so it should read many times as much text.
_FITTED_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class RetrievalConfig:
    """Configuration for the contamination search.

    The latent space has `rank` dimensions. It is fitted on the benchmark and, with the same total weight, on
    every passage of every document. A passage is a candidate if its cosine similarity is at least `min_cosine`
    times what it would be if it quoted the query. It is a leak if the common subsequence covers `min_overlap` of
    the query, or `min_overlap_with_answer` when the answer is nearby. An exact match of an informative n-gram of
    `run_words` words is a leak regardless of cosine and overlap. The benchmark is processed in blocks of
    `block_bytes`, each taking one pass over the corpus to fit and one to search.
    """

    rank: int = 192
    min_cosine: float = 0.35
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.45
    block_bytes: int = 1 << 20
    run_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return one row per document `key` and leaked `item_id`, with evidence from the best-matching passage.

    The evidence columns are `overlap`, `answer_found`, `cosine` and the passage's `first_word`. `benchmark` has
    `item_id`, `text` and optionally `answer`. Matching ignores case and punctuation. Null texts are treated as
    empty, and items with fewer than `MIN_ITEM_WORDS` words never match. Ids may be null or duplicated in either
    input; other columns are ignored.
    """
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        "item_id",
        encode_utf8("text").alias("text"),
        encode_utf8(answer).alias("answer"),
    ).distinct()
    texts = docs.select(document_key().alias("key"), encode_utf8("text").alias("text"))
    schema = f"{texts.select('key').schema.toDDL()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
    schema += "overlap double, answer_found boolean, cosine double, first_word long"

    with small_batches(docs.sparkSession):
        idf = compute_idf(docs)
    (corpus_bytes,) = texts.agg(coalesce_zero(F.sum(F.length("text")))).first()
    results = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    for block in _split_benchmark(items, config.block_bytes):
        with small_batches(docs.sparkSession):
            if index := _fit_benchmark_index(block, texts, corpus_bytes, idf, config):
                results.append(
                    materialize(
                        texts.mapInArrow(partial(_search_texts, search=index), schema),
                        "leaks",
                    )
                )
    best_match = F.max(
        F.struct("overlap", "answer_found", "cosine", "first_word")
    ).alias("best")
    return (
        reduce(DataFrame.union, results)
        .groupBy("key", "item_id")
        .agg(best_match)
        .select("key", "item_id", "best.*")
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the best `item_id` with its `overlap` for each row of `docs`."""
    leaks_per_doc = leaks.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("overlap"), "item_id", "overlap")).alias("best"),
    )
    return (
        docs.select(document_key().alias("key"))
        .join(leaks_per_doc, "key", "left")
        .select(
            F.col("key.doc_id").alias("doc_id"),
            F.col("n_items").isNotNull().alias("contaminated"),
            coalesce_zero("n_items").alias("n_items"),
            F.col("best.item_id").alias("item_id"),
            coalesce_zero("best.overlap").alias("overlap"),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that leak a benchmark item, preserving all columns."""
    key = unique_column_name(docs, "key")
    return (
        docs.withColumn(key, document_key())
        .join(leaks.select(F.col("key").alias(key)), key, "left_anti")
        .drop(key)
    )


def common_subsequence_weight(
    query: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of `query` and `text`, given `weights` per query word."""
    matches = query[:, None] == text
    has_match = matches.any(1)
    match_weights = matches[has_match][:, matches.any(0)] * weights[has_match, None]
    scores = np.zeros(match_weights.shape[1] + 1)
    for row_weights in match_weights:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + row_weights)
        )
    return float(scores[-1])


def _split_benchmark(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks small enough to send to every task: at most `block_bytes` plus one item."""
    size = F.length("text") + F.length("answer") + 1
    assigned = with_running_total(
        items.withColumn("lot", F.xxhash64("*")), "through", size, [], ["lot"]
    )
    assigned = materialize(
        assigned.withColumn("block", floor_div(F.col("through") - size, block_bytes)),
        "benchmark",
    )
    block_ids = sorted(
        row.block for row in assigned.select("block").distinct().collect()
    )
    return [
        assigned.where(F.col("block") == block_id).select("lot", *items.columns)
        for block_id in block_ids
    ]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Query index for one benchmark block. A passage embedding times `probes` gives its cosine with each query."""

    retrieval: RetrievalConfig
    item_ids: pa.Array
    items: WordHashes
    answers: WordHashes
    queries: Passages
    space: TermSpace
    weighted_basis: np.ndarray
    probes: np.ndarray
    min_cosines: np.ndarray
    runs: RunIndex

    def leaks(
        self, words: WordHashes
    ) -> dict[tuple[int, int], tuple[float, bool, float, int]]:
        """Return the best evidence for each (text, item) pair that passes verification."""
        passages, best = split_passages(words), {}
        embeddings = self.space.project(passages, self.weighted_basis)
        cosine_matches = ((*match, False) for match in self._candidates(embeddings))
        ngram_matches = (
            (*match, True) for match in self._quotations(words, passages, embeddings)
        )
        for passage, query, cosine, is_verbatim in chain(cosine_matches, ngram_matches):
            text = int(passages.text[passage])
            item = int(self.queries.text[query])
            start = int(passages.start[passage])
            if best.get((text, item), (0,))[0] == 1:
                continue
            doc_words = _text(words, text)
            overlap = self._overlap(
                query,
                doc_words[max(0, start - PASSAGE_WORDS) : start + 2 * PASSAGE_WORDS],
            )
            if is_verbatim or overlap >= min(
                self.retrieval.min_overlap, self.retrieval.min_overlap_with_answer
            ):
                has_answer = self._answer_near(item, doc_words, start)
                if is_verbatim or has_answer or overlap >= self.retrieval.min_overlap:
                    best[text, item] = max(
                        best.get((text, item), ()),
                        (overlap, has_answer, round(cosine, 4), start),
                    )
        return best

    def _candidates(self, embeddings: np.ndarray) -> Iterator[tuple[int, int, float]]:
        batch_size = max(1, (1 << 20) // len(self.min_cosines))
        for offset in range(0, len(embeddings), batch_size):
            cosines = embeddings[offset : offset + batch_size] @ self.probes
            candidates = np.flatnonzero(cosines >= self.min_cosines)
            for flat_idx in candidates[
                np.argsort(-cosines.flat[candidates], kind="stable")
            ].tolist():
                passage, query = divmod(flat_idx, len(self.min_cosines))
                yield offset + passage, query, min(1.0, float(cosines[passage, query]))

    def _quotations(
        self, words: WordHashes, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, query, cosine) for each passage and query that share a word n-gram."""
        current_block, seen = None, set()
        for text, word, item, item_word in self.runs.shared_with(words):
            if (block := (text, word // BLOCK_WORDS)) != current_block:
                current_block, seen = block, set()
            if (item_block := (item, item_word // BLOCK_WORDS)) not in seen:
                seen.add(item_block)
                passage = _passage_index_for_block(passages, *block)
                query = _passage_index_for_block(self.queries, *item_block)
                yield passage, query, min(
                    1.0, float(embeddings[passage] @ self.probes[:, query])
                )

    def _overlap(self, query: int, context: np.ndarray) -> float:
        query_words = _text(self.items, self.queries.text[query])[
            self.queries.start[query] :
        ][:PASSAGE_WORDS]
        weights = self.space.weights[query_words >> 64 - TERM_BITS].astype(np.float64)
        return round(
            common_subsequence_weight(query_words, weights, context) / weights.sum(), 6
        )

    def _answer_near(self, item: int, doc_words: np.ndarray, start: int) -> bool:
        question = _text(self.items, item)
        answer = _text(self.answers, item)
        answer = answer if len(answer) else question[-CLOSING_WORDS:]
        context = doc_words[
            max(0, start - PASSAGE_WORDS) : start
            + 2 * PASSAGE_WORDS
            + len(question)
            + len(answer)
        ]
        return len(context) >= len(answer) and bool(
            (sliding_window_view(context, len(answer)) == answer).all(1).any()
        )


def _fit_benchmark_index(
    block: DataFrame,
    corpus: DataFrame,
    corpus_bytes: int,
    idf: np.ndarray,
    config: RetrievalConfig,
) -> _BenchmarkIndex | None:
    """Fit the index for one benchmark block, or return None if no item has at least `MIN_ITEM_WORDS` words."""
    table = block.toArrow().sort_by("lot")
    table = table.filter(
        np.diff(_tokenise_texts(table["text"]).offsets) >= MIN_ITEM_WORDS
    )
    if not len(table):
        return None
    items = _tokenise_texts(table["text"])
    queries = split_passages(items)
    space = TermSpace.around(queries, idf)

    corpus_weight = min(1.0, table["text"].nbytes / max(corpus_bytes, 1))
    num_partitions = max(
        corpus.sparkSession.sparkContext.defaultParallelism,
        corpus_bytes // _FITTED_BYTES_PER_TASK,
    )
    training_df = block.select("text", F.lit(1.0).alias("emphasis")).coalesce(1)
    training_df = training_df.union(
        corpus.select("text", F.lit(corpus_weight)).coalesce(num_partitions)
    )
    weighted_basis = space.weighted(randomised_svd(training_df, space, config.rank)[1])

    # Projection shrinks a query's cosines. Dividing by its squared norm in the latent space corrects for that.
    query_embeddings = space.project(queries, weighted_basis)
    probes = (
        query_embeddings
        / np.maximum(np.square(query_embeddings).sum(1, keepdims=True), 1e-6)
    ).T
    query_lengths = np.minimum(
        np.diff(items.offsets)[queries.text] - queries.start, PASSAGE_WORDS
    )
    min_cosines = (config.min_cosine * np.sqrt(query_lengths / PASSAGE_WORDS)).astype(
        np.float32
    )
    item_ids = table["item_id"].combine_chunks()
    answers = _tokenise_texts(table["answer"])
    runs = RunIndex.of(items, idf, config.run_words)
    return _BenchmarkIndex(
        config,
        item_ids,
        items,
        answers,
        queries,
        space,
        weighted_basis,
        probes,
        min_cosines,
        runs,
    )


def _tokenise_texts(texts: pa.ChunkedArray) -> WordHashes:
    return hash_words(as_packed_texts(texts.combine_chunks()))


def _text(words: WordHashes, text_idx: int) -> np.ndarray:
    return words.hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]


def _passage_index_for_block(passages: Passages, text: int, block: int) -> int:
    """Return the index of the passage starting at `block`. A text's last block maps to the last passage, which it ends."""
    start, end = np.searchsorted(passages.text, [text, text + 1]).tolist()
    return min(start + block, end - 1)


@releasing_memory
def _search_texts(
    batches: Iterator[pa.RecordBatch], search: _BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            if leaks := search.leaks(hash_words(texts)):
                text_idx, item_idx = np.array(list(leaks)).T
                evidence = zip(
                    ("overlap", "answer_found", "cosine", "first_word"),
                    map(list, zip(*leaks.values())),
                )
                ids = {
                    "key": batch["key"][row_slice].take(text_idx),
                    "item_id": search.item_ids.take(item_idx),
                }
                yield pa.record_batch(ids | dict(evidence))
