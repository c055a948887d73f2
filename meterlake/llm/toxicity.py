"""Toxicity classification by compression distance, comparing two zstandard dictionaries on each window of text.

Toxic text consists mostly of ordinary words, so two steps keep the weak signal from being lost in noise.
First, each word is encoded as two fixed-width hashes (stem and full word), so that every match covers whole
hashes and carries equal weight. Second, the dictionaries are trained contrastively: each holds the discriminative
words and stems of its class, followed by the words common to both, which then cost the same under either.

Windows are flagged by a threshold on the bytes saved, and a logistic regression over a text's windows gives
the score. Both are calibrated on labelled texts held out from dictionary training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_start_mask,
    iter_text_slices,
    encode_utf8,
)
from meterlake.llm.sampling import sample_per_label
from meterlake.llm.words import hash_stems_and_words
from meterlake.sources.scratch import materialize

SAMPLE_DOCS = 20_000
WINDOW_CODES = 48
STEM_BYTES = 5
NUM_DISCRIMINATIVE_WORDS = 12_000
NUM_COMMON_WORDS = 1_024
TOXICITY_THRESHOLD = 0.5

# A word is discriminative for a class if it is this many times as frequent there and its G statistic is significant.
# The minimum G statistic depends on the sample, so it is calibrated along with the threshold.
_MIN_LIFT = 6.0
_EVIDENCE_LEVELS = (8, 16, 32, 64)
_COVERING_WORDS = 6
_FOLDS = 4
_CANDIDATE_WORDS = 200_000
_CODE_BYTES = 8
_THRESHOLDS = (1, 3, 6, 12)
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one, and windows per text."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        bytes_saved = []
        window_counts = np.zeros(len(texts), np.int64)
        for rows, chunk in iter_text_slices(texts):
            words = hash_stems_and_words(chunk, STEM_BYTES)
            window_counts[rows] = np.maximum(
                1, -(-np.diff(words.offsets) // WINDOW_CODES)
            )
            text_ids = segment_ids(window_counts[rows])
            starts = words.offsets[text_ids] + WINDOW_CODES * ranges(
                0, window_counts[rows]
            )
            ends = np.minimum(starts + WINDOW_CODES, words.offsets[text_ids + 1])
            hash_bytes = words.hashes.tobytes()
            for start, end in zip(
                (starts * _CODE_BYTES).tolist(), (ends * _CODE_BYTES).tolist()
            ):
                # Zero padding keeps zstandard from storing a window raw, and from skipping matches near its end.
                window = hash_bytes[start:end] + bytes(64)
                bytes_saved.append(
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                )
        return np.array(bytes_saved, np.int64), window_counts


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that flags windows saving at least `threshold` bytes; `weights` map their features to log odds."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is treated as an empty string."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            bytes_saved, window_counts = self.dictionaries.savings(texts)
            return pa.array(
                _sigmoid(
                    _build_features(bytes_saved, window_counts, self.threshold)
                    @ self.weights
                )
            )

        return toxicity(encode_utf8(text))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS
) -> ToxicityModel:
    """Train on the full text of at most `sample_docs` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Classes are sampled evenly and reweighted to their true proportions. Texts stay on the executors. Rows with
    a null id or label are ignored; a document with both labels counts for both classes. Unless both classes are
    present, the model gives every text the same score, which is below 0.5 unless all labels were toxic.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).where(F.col("label").isin(0, 1))
    sampled_labels = sample_per_label(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), sample_docs
    )
    sample = materialize(
        docs.select("doc_id", encode_utf8("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label", "label_rows")
        .distinct()
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS))),
        "toxicity-sample",
    )
    min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        log_odds = 4.0 if max_label else -4.0
        return ToxicityModel(
            CompressionDictionaries(b"", b""),
            _THRESHOLDS[0],
            np.array([log_odds, 0, 0, 0]),
        )
    return _calibrate(sample, _train_dictionaries(sample), sample_docs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5) for each row of `docs`.

    Only `text` is scored; null and empty texts count as one window with no bytes saved. Ids may be null or duplicated.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter `docs` to rows that score below 0.5, keeping all columns. Does not shuffle."""
    return docs.where(model.score("text") < TOXICITY_THRESHOLD)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=3,
        min_match=6,
    )
    padding = bytes(_CODE_BYTES)
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _count_document_frequencies(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's most frequent words and their document frequencies, indexed by (word, fold, label)."""
    count_exprs = [
        F.count_if(2 * F.col("fold") + F.col("label") == cell).alias(f"cell_{cell}")
        for cell in range(2 * _FOLDS)
    ]
    word_counts = (
        sample.mapInArrow(
            _extract_distinct_words, "word long, text long, fold long, label int"
        )
        .groupBy("word")
        .agg(F.count("*").alias("texts"), *count_exprs)
        .where(F.col("texts") > 1)
        .orderBy(F.desc("texts"), "word")
        .limit(_CANDIDATE_WORDS)
        .toArrow()
    )
    doc_freqs = np.stack(
        [column.to_numpy() for column in word_counts.columns[2:]], axis=1
    )
    return word_counts["word"].to_numpy(), doc_freqs.reshape(-1, _FOLDS, 2)


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in iter_text_slices(batch["text"]):
            words = hash_stems_and_words(chunk, STEM_BYTES)
            order = np.argsort(words.hashes, kind="stable")
            hashes, text_ids = (
                words.hashes[order].view(np.int64),
                segment_ids(np.diff(words.offsets))[order],
            )
            is_first = run_start_mask(hashes, text_ids)
            metadata = {
                name: batch[name][rows].take(text_ids[is_first])
                for name in ("fold", "label")
            }
            yield pa.record_batch(
                {"word": hashes[is_first], "text": text_ids[is_first]} | metadata
            )


def _train_dictionaries(sample: DataFrame) -> list[list[CompressionDictionaries]]:
    """Train dictionaries at each evidence level, holding out each fold in turn and finally using the full sample.

    As in zstandard's own trainer, words are selected by coverage: each must be among the most discriminative
    words of some text. This excludes the many words that merely occur in a heavily duplicated text of one class.
    """
    words, doc_freqs = _count_document_frequencies(sample)
    train_fold_masks = np.arange(_FOLDS + 1)[:, None] != np.arange(_FOLDS)
    evidence = [
        _rank_discriminative_words(words, doc_freqs[:, mask].sum(1))
        for mask in train_fold_masks
    ]
    covering_df = sample.mapInArrow(
        partial(_select_covering_words, evidence=evidence), "left_out long, word long"
    ).distinct()
    holdout_folds, covering_words = (
        column.to_numpy() for column in covering_df.toArrow().columns
    )

    def build_dictionaries(fold: int, min_evidence: float) -> CompressionDictionaries:
        selected = (
            scores[
                (scores >= min_evidence)
                & scores.index.isin(covering_words[holdout_folds == fold])
            ]
            for scores in evidence[fold]
        )
        # The end of a dictionary is the cheapest to reference, so the most useful words go last.
        ordinary, toxic = (scores.index.to_numpy()[::-1] for scores in selected)
        common = words[:NUM_COMMON_WORDS][
            ~np.isin(words[:NUM_COMMON_WORDS], np.append(ordinary, toxic))
        ][::-1]
        return CompressionDictionaries(
            np.append(toxic, common).tobytes(), np.append(ordinary, common).tobytes()
        )

    return [
        [build_dictionaries(fold, min_evidence) for min_evidence in _EVIDENCE_LEVELS]
        for fold in range(_FOLDS + 1)
    ]


def _rank_discriminative_words(
    words: np.ndarray, doc_freqs: np.ndarray
) -> list[pd.Series]:
    """Rank each label's discriminative words by descending G statistic, given `doc_freqs` per (word, label)."""
    label_totals = doc_freqs.sum(0) + 1
    expected = doc_freqs.sum(1, keepdims=True) * label_totals / label_totals.sum()
    evidence = pd.Series(
        2
        * (
            doc_freqs * np.log(np.maximum(doc_freqs, 1) / np.maximum(expected, 1e-9))
        ).sum(1),
        words,
    )
    rates = doc_freqs / label_totals
    is_discriminative = (rates >= _MIN_LIFT * rates[:, ::-1]) & (
        evidence.to_numpy() >= min(_EVIDENCE_LEVELS)
    )[:, None]
    return [
        evidence[mask]
        .sort_values(ascending=False, kind="stable")
        .head(NUM_DISCRIMINATIVE_WORDS)
        for mask in is_discriminative.T
    ]


def _select_covering_words(
    batches: Iterator[pa.RecordBatch], evidence: list[list[pd.Series]]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's most discriminative words for its label, under every ranking trained on that text."""
    for word_batch in _extract_distinct_words(batches):
        words, text_ids, folds, labels = (
            column.to_numpy() for column in word_batch.columns
        )
        for holdout_fold, (ordinary, toxic) in enumerate(evidence):
            ranks = np.where(
                labels,
                toxic.index.get_indexer(words),
                ordinary.index.get_indexer(words),
            )
            rows = np.flatnonzero((ranks >= 0) & (folds != holdout_fold))
            rows = rows[np.lexsort((ranks[rows], text_ids[rows]))]
            top_words = np.unique(
                words[rows[ranges(0, np.bincount(text_ids[rows])) < _COVERING_WORDS]]
            )
            yield pa.record_batch(
                {"left_out": np.full(len(top_words), holdout_fold), "word": top_words}
            )


def _build_features(
    bytes_saved: np.ndarray, window_counts: np.ndarray, threshold: int
) -> np.ndarray:
    """Build per-text features: intercept, whether any window is flagged, and log total and max flagged savings."""
    starts = lengths_to_offsets(window_counts)[:-1]
    flagged_savings = np.where(bytes_saved >= threshold, bytes_saved / _CODE_BYTES, 0)
    total_savings = np.add.reduceat(flagged_savings, starts)
    max_savings = np.maximum.reduceat(flagged_savings, starts)
    return np.stack(
        [
            np.ones(len(window_counts)),
            total_savings > 0,
            np.log1p(total_savings),
            np.log1p(max_savings),
        ],
        axis=1,
    )


def _calibrate(
    sample: DataFrame, trained: list[list[CompressionDictionaries]], max_rows: int
) -> ToxicityModel:
    """Select the evidence level, threshold and weights that minimise log loss on out-of-fold features."""
    feature_table = (
        sample.mapInArrow(
            partial(_compute_fold_savings, trained=trained),
            "label int, label_rows long, features array<float>",
        )
        .orderBy(F.xxhash64("features"), "label")
        .limit(max_rows)
        .toArrow()
    )
    param_grid = list(product(trained[-1], _THRESHOLDS))
    labels = feature_table["label"].to_numpy()
    features = (
        np.stack(feature_table["features"].to_numpy())
        .reshape(len(labels), len(param_grid), -1)
        .swapaxes(0, 1)
    )
    sampling_weights = (
        feature_table["label_rows"].to_numpy() / np.bincount(labels)[labels]
    )
    row_weights = sampling_weights / sampling_weights.mean()
    losses, weights = zip(
        *(
            _fit_logistic(matrix.astype(float), labels, row_weights)
            for matrix in features
        )
    )
    best_idx = int(np.argmin(losses))
    return ToxicityModel(*param_grid[best_idx], weights[best_idx])


def _compute_fold_savings(
    batches: Iterator[pa.RecordBatch], trained: list[list[CompressionDictionaries]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_batch = batch.filter(folds == fold)
            savings_by_level = [
                dictionaries.savings(fold_batch["text"])
                for dictionaries in trained[fold]
            ]
            features = np.hstack(
                [
                    _build_features(*savings, threshold)
                    for savings, threshold in product(savings_by_level, _THRESHOLDS)
                ]
            )
            yield fold_batch.select(["label", "label_rows"]).append_column(
                "features", pa.array(list(features.astype("f4")))
            )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, row_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised logistic regression with damped Newton steps and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(40):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (row_weights * (predicted - labels)) + _L2_PENALTY * weights
        )
        hessian = (features.T * (row_weights * predicted * (1 - predicted))) @ features
        weights -= 0.5 * np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return (
        float(row_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))),
        weights,
    )
