"""Toxicity scoring that is robust to obfuscated spelling.

Each text is first deobfuscated by the noisy-channel decoder. Its words are then looked up in a table of *cues*: words
and word prefixes that are much more frequent in toxic documents than in others. A logistic regression model maps the
total cue weight and the text length to a probability. Everything is learned from the corpus and its labels; there is
no built-in word list. All lookup tables have a fixed size, and scoring requires no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.llm.arrays import (
    GOLDEN_RATIO_64,
    LETTER,
    LOW_BYTE_MASKS,
    Ragged,
    to_ragged_bytes,
    classify_utf8_bytes,
    sliding_uint64,
    find_runs,
    slice_batches,
    span_hashes,
)
from dossier.llm.deobfuscation import Deobfuscator, fit_character_model
from dossier.llm.frames import Kernel, map_slices, sanitize_text
from dossier.llm.labels import (
    deduplicate_labels,
    join_labels,
    sigmoid,
    collect_training_sample,
)
from dossier.operators.skew import removing_steps

THRESHOLD = 0.7
MAX_CALIBRATION_ROWS = 20_000

PREFIX_BYTES = (4, 5, 6, 7, 8)
BUCKET_BITS = 21

# A cue must be at least MIN_LIFT times more frequent in toxic texts, with a log-likelihood ratio >= MIN_SUPPORT.
MIN_LIFT = 40.0
MIN_SUPPORT = 6.0

_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 40
_SHORT_TEXT_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity classifier: character model costs, cue weights per hash bucket and logistic coefficients."""

    costs: Broadcast
    cue_weights: Broadcast
    coefficients: np.ndarray

    def restored(self, text: Column | str) -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Null becomes an empty string."""
        costs = self.costs
        return map_slices(
            sanitize_text(text), lambda: Deobfuscator(costs.value).restore, "string"
        )

    def toxicity(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic.

        Null and empty texts are scored as texts with no cues, and long texts are not truncated. A model fitted without
        any labels returns 0.5.
        """
        coefficients = self.coefficients

        def predict_proba(features: np.ndarray) -> pa.Array:
            return pa.array(sigmoid(features @ coefficients))

        return _map_cue_features(
            text, self.costs, self.cue_weights, predict_proba, "double"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including duplicates.

        Other columns are ignored, and empty input produces empty output.
        """
        return docs.select("doc_id", self.toxicity("text").alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop rows that score at or above ``threshold``, preserving all columns."""
        return docs.where(self.toxicity("text") < threshold)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_calibration_rows: int = MAX_CALIBRATION_ROWS
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic``.

    The character model is fitted on all documents and the cue weights on all labelled documents, without deduplicating
    rows. Null labels and ids are excluded, and conflicting labels resolve to positive. Only the three logistic
    coefficients are fitted on a sample, capped at ``max_calibration_rows``.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    costs = broadcast(fit_character_model(docs))
    with removing_steps():
        deduped_labels = deduplicate_labels(labels, "toxic")
        cue_weights = broadcast(
            compute_cue_weights(
                _aggregate_cue_counts(join_labels(docs, deduped_labels), costs)
            )
        )
        features = _map_cue_features(
            "text",
            costs,
            cue_weights,
            lambda rows: pa.array(rows.tolist()),
            "array<double>",
        )
        sample = collect_training_sample(
            docs, deduped_labels, features, max_calibration_rows
        )
    return ToxicityModel(costs, cue_weights, fit_logistic(*sample))


def _extract_cues(
    texts: pa.Array,
) -> tuple[Ragged, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each text's word hashes, plus (word indices, hash buckets) for whole words and each prefix length."""
    data = to_ragged_bytes(texts)
    starts, ends = find_runs(classify_utf8_bytes(data.values) == LETTER, data.offsets)
    words = Ragged(
        span_hashes(data.values, starts, ends), np.searchsorted(starts, data.offsets)
    )
    word_indices = np.arange(len(starts))
    prefixes = sliding_uint64(data.values)[starts]
    sizes = ends - starts
    cue_hashes = [(word_indices, words.values)]
    for length in PREFIX_BYTES:
        word_indices = word_indices[sizes[word_indices] > length]
        cue_hashes.append(
            (
                word_indices,
                (prefixes[word_indices] & LOW_BYTE_MASKS[length]) * GOLDEN_RATIO_64,
            )
        )
    return words, [
        (indices, (hashes >> (64 - BUCKET_BITS)).view(np.int64))
        for indices, hashes in cue_hashes
    ]


def count_cues(counts: np.ndarray, texts: pa.Array, is_toxic: np.ndarray) -> None:
    """Increment ``counts`` in place by label and bucket. Each distinct word is counted once per text."""
    words, cues = _extract_cues(texts)
    rows = words.rows()
    is_first_occurrence = np.zeros(len(words.values), np.bool_)
    is_first_occurrence[
        np.unique(words.values + rows.view(np.uint64), return_index=True)[1]
    ] = True
    label_offsets = is_toxic[rows].astype(np.int64) << BUCKET_BITS
    for word_indices, buckets in cues:
        np.add.at(
            counts.ravel(),
            (label_offsets[word_indices] + buckets)[is_first_occurrence[word_indices]],
            1,
        )


def _aggregate_cue_counts(examples: DataFrame, costs: Broadcast) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deobfuscator = Deobfuscator(costs.value)
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in slice_batches(batches, "text"):
            count_cues(
                counts, deobfuscator.restore(batch["text"]), np.asarray(batch["label"])
            )
        buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": buckets,
                "clean": counts[0, buckets],
                "toxic": counts[1, buckets],
            }
        )

    texts = examples.select(sanitize_text().alias("text"), "label")
    partial_counts = texts.mapInArrow(
        count_partition, "bucket bigint, clean bigint, toxic bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    counts[:, totals["bucket"].to_numpy()] = (
        totals["clean"].to_numpy(),
        totals["toxic"].to_numpy(),
    )
    return counts


def compute_cue_weights(counts: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed fraction of occurrences in toxic texts, or 0 if it does not qualify as a cue."""
    weights, (total_clean, total_toxic) = np.zeros(
        counts.shape[1], np.float32
    ), counts.sum(axis=1)
    if total_clean and total_toxic:
        buckets = np.flatnonzero(counts[1])
        (clean, toxic), base_rate = counts[:, buckets], total_toxic / (
            total_clean + total_toxic
        )
        toxic_rate = toxic / (toxic + clean)
        llr = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
            np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate)
        )
        is_cue = (toxic / total_toxic >= MIN_LIFT * (clean + 0.5) / total_clean) & (
            llr >= MIN_SUPPORT
        )
        weights[buckets] = is_cue * toxic / (toxic + clean + 1)
    return weights


def cue_features(texts: pa.Array, cue_weights: np.ndarray) -> np.ndarray:
    """Return the intercept, log total cue weight and log length features of each deobfuscated text.

    Each word contributes the maximum weight among its cues.
    """
    words, cues = _extract_cues(texts)
    max_weights = np.zeros(len(words.values), np.float32)
    for word_indices, buckets in cues:
        weights = cue_weights[buckets]
        matches = np.flatnonzero(weights)
        np.maximum.at(max_weights, word_indices[matches], weights[matches])
    total_weights = words.reduce(max_weights, np.float64)
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(total_weights),
            np.log1p(words.sizes / _SHORT_TEXT_WORDS),
        ]
    )


def _map_cue_features(
    text: Column | str,
    costs: Broadcast,
    cue_weights: Broadcast,
    postprocess: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    def build_kernel() -> Kernel:
        deobfuscator = Deobfuscator(costs.value)
        return lambda texts: postprocess(
            cue_features(deobfuscator.restore(texts), cue_weights.value)
        )

    return map_slices(sanitize_text(text), build_kernel, return_type)


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression on the three cue features using damped Newton steps."""
    features = features.reshape(-1, 3)
    coefficients = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - _RIDGE_PENALTY * coefficients
        )
        coefficients += step / max(np.abs(step).max() / 2, 1)
    return coefficients
