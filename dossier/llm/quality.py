"""A quality classifier that uses gradient-boosted trees over per-document statistics.

The features are language-agnostic. They are computed on a bounded sample of labelled documents for training, and then
on every document for scoring, which needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dossier.llm.arrays import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    Ragged,
    to_ragged_bytes,
    classify_utf8_bytes,
    is_any_of,
    skipgram_hashes,
    find_runs,
    span_hashes,
    count_by_key,
)
from dossier.llm.boosting import BoostingParams, Forest, fit_forest
from dossier.llm.frames import map_slices, sanitize_text
from dossier.llm.labels import deduplicate_labels, collect_training_sample
from dossier.operators.skew import removing_steps

MAX_TRAINING_ROWS = 50_000

_HASH_BITS = 48


@dataclass(frozen=True)
class QualityModel:
    """A fitted document quality classifier."""

    forest: Forest

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the probability of good quality (``score``) for each row.

        Null and empty texts are scored with all features set to 0. Long texts are not truncated, and the score depends
        only on the text. Empty input returns an empty DataFrame. A model trained without labels predicts 0.5.
        """
        forest = self.forest

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(forest.predict(_feature_matrix(texts)))

        return docs.select(
            "doc_id",
            map_slices(sanitize_text(), lambda: predict, "double").alias("score"),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` on at most ``max_training_rows`` labelled documents.

    Rows with a null label or id are dropped. If an id has conflicting labels, the positive label takes precedence.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _feature_matrix(texts)
        return Ragged(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        ).to_lists()

    features = map_slices(sanitize_text(), lambda: extract_features, "array<double>")
    with removing_steps():
        sample = collect_training_sample(
            docs, deduplicate_labels(labels, "quality"), features, max_training_rows
        )
    return QualityModel(fit_forest(*sample, params))


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, composition and repetition features. Words are split on whitespace; lengths are in bytes."""
    data = to_ragged_bytes(texts)
    byte_classes = classify_utf8_bytes(data.values)
    starts, ends = find_runs(byte_classes != SPACE, data.offsets)
    words = Ragged(
        span_hashes(data.values, starts, ends), np.searchsorted(starts, data.offsets)
    )
    line_starts, line_ends = find_runs(data.values != ord("\n"), data.offsets)
    lines = Ragged(
        span_hashes(data.values, line_starts, line_ends),
        np.searchsorted(line_starts, data.offsets),
    )
    padded_words = words.padded(2)
    trigrams = Ragged(
        skipgram_hashes(padded_words.values, [0, 1, 2])[padded_words.values[:-2] != 0],
        words.offsets,
    )
    word_counts = _count_hashes_per_row(words)
    is_punctuation = is_any_of(data.values, b".,;:?'\"()-")

    def mean(items: Ragged, values: np.ndarray) -> np.ndarray:
        return items.reduce(values, np.int32) / np.maximum(items.sizes, 1)

    def duplicate_ratio(items: Ragged, counts: Ragged) -> np.ndarray:
        return (items.sizes - counts.sizes) / np.maximum(items.sizes, 1)

    return {
        "words": words.sizes,
        "words_per_line": words.sizes / np.maximum(lines.sizes, 1),
        "word_length": mean(words, ends - starts),
        "short_words": mean(
            words, (ends - starts <= 3) & (byte_classes[starts] == LETTER)
        ),
        "long_words": mean(words, ends - starts > 20),
        "words_not_opened_by_a_letter": mean(words, byte_classes[starts] != LETTER),
        "words_ending_a_sentence": mean(
            words, is_any_of(data.values[ends - 1], b".!?")
        ),
        "lines_ending_a_sentence": mean(
            lines, is_any_of(data.values[line_ends - 1], b".!?")
        ),
        "letters": mean(data, byte_classes == LETTER),
        "capitals": mean(data, is_any_of(data.values, string.ascii_uppercase.encode())),
        "digits": mean(data, byte_classes == NUMBER),
        "punctuation": mean(data, is_punctuation),
        "symbols": mean(data, (byte_classes == OTHER) & ~is_punctuation),
        "commonest_word": word_counts.reduce(word_counts.values, how=np.maximum)
        / np.maximum(words.sizes, 1),
        "repeated_words": duplicate_ratio(words, word_counts),
        "repeated_triples": duplicate_ratio(trigrams, _count_hashes_per_row(trigrams)),
        "repeated_lines": duplicate_ratio(lines, _count_hashes_per_row(lines)),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _count_hashes_per_row(hashes: Ragged) -> Ragged:
    """Count the occurrences of each distinct hash within each row."""
    keys, counts = count_by_key(
        (hashes.rows(np.uint64) << _HASH_BITS) | (hashes.values >> (64 - _HASH_BITS))
    )
    return Ragged(
        counts,
        np.searchsorted(
            keys >> _HASH_BITS, np.arange(hashes.height + 1, dtype=np.uint64)
        ),
    )
