"""Language identification with a small byte-level convolutional neural network.

The network embeds a fixed-length window of bytes, applies convolution filters of several widths, max-pools each
filter's activations and predicts the language with a softmax layer. It is trained in NumPy on a bounded sample.
At inference, texts of any length are split into windows and scored by the length-weighted mean log probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    PackedTexts,
    as_packed_texts,
    lengths_to_offsets,
    segment_ids,
    ranges,
    iter_text_slices,
    encode_utf8,
)
from meterlake.llm.sampling import sample_per_label

UNDETERMINED = "und"
SAMPLE_DOCS = 8_000
EXCERPT_BYTES = 2_048
TRAINING_STEPS = 600

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_SPAN = max(FILTER_WIDTHS)
_PADDING = ord(" ")
_WINDOWS_PER_BATCH = 32
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Trained network parameters. All filters are stored in one matrix, with narrower filters zero-padded."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams and filter activations, both indexed by (position, window)."""
        ngrams = sliding_window_view(windows.T, _SPAN, axis=0)
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return ngrams, (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute hidden features and log probabilities from max-pooled activations."""
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, _log_softmax(features @ self.output + self.output_bias)

    def probabilities(self, texts: PackedTexts) -> np.ndarray:
        """Return language probabilities, one row per text. Windows overlap to cover every filter position."""
        stride = WINDOW_BYTES - _SPAN + 1
        window_counts = np.maximum(1, -(-np.diff(texts.offsets) // stride))
        text_ids = segment_ids(window_counts)
        starts = texts.offsets[text_ids] - 1 + stride * ranges(0, window_counts)
        windows = _extract_windows(
            texts.data, starts, texts.offsets[text_ids], texts.offsets[text_ids + 1]
        )
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        _, log_probs = self.classify(
            np.concatenate([self.convolve(batch)[1].max(0) for batch in batches])
        )

        weights = np.minimum(stride, texts.offsets[text_ids + 1] - starts)[:, None]
        window_offsets = lengths_to_offsets(window_counts)[:-1]
        return np.exp(
            _log_softmax(
                np.add.reduceat(log_probs * weights, window_offsets)
                / np.add.reduceat(weights, window_offsets)
            )
        )


def fit_language_model(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, steps: int = TRAINING_STEPS
) -> LanguageModel:
    """Train on the `text` and `lang` columns of up to `sample_docs` documents, sampled evenly across languages.

    Each document contributes an excerpt of up to `EXCERPT_BYTES` at a hash-derived offset. Rows with no ID, no
    language or no letters are excluded. Training is deterministic and independent of row order.
    """
    sampled_ids = sample_per_label(
        docs.select("doc_id", F.col("lang").alias("label")), sample_docs
    )
    max_offset = F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0))
    excerpt = F.substring(
        encode_utf8("text"),
        (F.pmod(F.xxhash64("text"), max_offset + 1) + 1).cast("int"),
        F.lit(EXCERPT_BYTES),
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .where(_has_letter())
        .select("label", excerpt.alias("excerpt"))
        .orderBy(F.xxhash64("excerpt"), "label")
        .limit(sample_docs)
        .toArrow()
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(0)
    model = _init_model(tuple(languages), rng)
    if len(languages) > 1:
        _train(
            model,
            as_packed_texts(sample["excerpt"].combine_chunks()),
            labels,
            steps,
            rng,
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full `text`, returning `doc_id`, `lang_pred` and a probability `score`.

    Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken by language sort order. IDs may be null or duplicated; other columns are ignored.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("language string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), len(model.languages)))
        for rows, batch in iter_text_slices(texts):
            probabilities[rows] = model.probabilities(batch)
        predictions = pa.array(model.languages).take(probabilities.argmax(1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(probabilities.max(1))], ["language", "score"]
        )

    scored = docs.select(
        "doc_id",
        _has_letter().alias("readable"),
        predict_language_udf(encode_utf8("text")).alias("best"),
    )
    return scored.select(
        "doc_id",
        F.when(F.col("readable"), F.col("best.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("readable"), F.col("best.score")).otherwise(0.0).alias("score"),
    )


def _has_letter():
    return F.col("text").rlike(r"\p{L}")


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(1, keepdims=True))


def _extract_windows(
    data: np.ndarray,
    starts: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Extract a window at each start offset, replacing bytes outside its [lower, upper) bounds with spaces."""
    padded = np.pad(data, (1, WINDOW_BYTES))
    positions = np.arange(WINDOW_BYTES)
    in_bounds = (positions >= (lower_bounds - starts)[:, None]) & (
        positions < (upper_bounds - starts)[:, None]
    )
    return np.where(
        in_bounds, sliding_window_view(padded, WINDOW_BYTES)[starts + 1], _PADDING
    )


def _filter_mask() -> np.ndarray:
    """Return a mask of the filter matrix weights that fall within each filter's width."""
    return np.arange(_SPAN * EMBEDDING_SIZE)[:, None] < EMBEDDING_SIZE * np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )


def _init_model(languages: tuple[str, ...], rng: np.random.Generator) -> LanguageModel:
    mask = _filter_mask()
    return LanguageModel(
        languages,
        embedding=0.3 * rng.standard_normal((256, EMBEDDING_SIZE), np.float32),
        filters=0.2 * rng.standard_normal(mask.shape, np.float32) * mask,
        filter_bias=np.zeros(mask.shape[1], np.float32),
        output=0.1 * rng.standard_normal((mask.shape[1], len(languages)), np.float32),
        output_bias=np.zeros(len(languages), np.float32),
    )


def _train(
    model: LanguageModel,
    texts: PackedTexts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on random crops. Crop lengths vary to cover short texts and partial final windows."""
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for step in range(1, steps + 1):
        rows = rng.integers(len(labels), size=_WINDOWS_PER_STEP)
        text_lengths = texts.offsets[rows + 1] - texts.offsets[rows]
        crop_lengths = np.minimum(
            text_lengths, rng.integers(_SPAN, 3 * WINDOW_BYTES // 2, len(rows))
        )
        crop_starts = texts.offsets[rows] + rng.integers(
            text_lengths - crop_lengths + 1
        )
        windows = _extract_windows(
            texts.data, crop_starts - 1, crop_starts, crop_starts + crop_lengths
        )

        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(model, windows, labels[rows]).items():
            exp_avg, exp_avg_sq = moments.get(name, (0, 0))
            exp_avg, exp_avg_sq = moments[name] = (
                0.9 * exp_avg + 0.1 * gradient,
                0.99 * exp_avg_sq + 0.01 * gradient**2,
            )
            getattr(model, name)[...] -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            )


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Return mean cross-entropy gradients by parameter name. Max pooling backpropagates only through the argmax."""
    ngrams, activations = model.convolve(windows)
    max_positions = activations.argmax(0)
    features, log_probs = model.classify(
        np.take_along_axis(activations, max_positions[None], 0)[0]
    )
    rows = np.arange(len(windows))

    d_logits = np.exp(log_probs)
    d_logits[rows, labels] -= 1
    d_logits /= len(windows)
    d_pooled = (d_logits @ model.output.T) * (features > 0)
    pooled_bytes = ngrams[max_positions, rows[:, None]]
    pooled_inputs = model.embedding[pooled_bytes].reshape(*d_pooled.shape, -1)
    d_inputs = (d_pooled[:, :, None] * model.filters.T).reshape(-1, EMBEDDING_SIZE)
    return {
        "embedding": np.stack(
            [np.bincount(pooled_bytes.ravel(), column, 256) for column in d_inputs.T],
            axis=1,
        ),
        "filters": np.einsum("wfi,wf->if", pooled_inputs, d_pooled) * _filter_mask(),
        "filter_bias": d_pooled.sum(0),
        "output": features.T @ d_logits,
        "output_bias": d_logits.sum(0),
    }
