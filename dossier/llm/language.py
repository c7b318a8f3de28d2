"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates counts in each task and shuffles only the partial sums. Scoring needs no shuffle: the
log-probability matrix is broadcast and multiplied with the sparse count matrix of each batch of texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, isnotnull, lit

from dossier.llm.arrays import (
    LETTER,
    Ragged,
    to_ragged_bytes,
    classify_utf8_bytes,
    sizes_to_offsets,
    shift_values,
    slice_batches,
    count_by_key,
)
from dossier.llm.frames import map_slices, sanitize_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
SMOOTHING = 0.1

# Together these cap the broadcast matrix at 128 MB; four languages take 2 MB.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted naive Bayes model: sorted languages, their log priors and per-language bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language (``lang_pred``) and its posterior (``score``) for each row.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties are broken alphabetically. Long texts are not truncated. Predictions depend only on the text, so duplicate
        rows get the same result. Empty input returns an empty DataFrame.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        priors = self.log_priors
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def predict(texts: pa.Array) -> pa.Array:
            buckets, counts = count_ngrams(texts)
            log_joint = np.full((len(labels), len(texts)), -np.inf)
            for lang_idx, weights in enumerate(broadcast_log_probs.value):
                log_joint[lang_idx] = priors[lang_idx] + buckets.reduce(
                    weights[buckets.values] * counts, np.float64
                )
            is_scorable = (buckets.sizes > 0) & (len(priors) > 0)
            best_idx = np.where(is_scorable, log_joint.argmax(axis=0), len(priors))
            scores = np.zeros(len(texts))
            scores[is_scorable] = 1 / np.exp(
                log_joint[:, is_scorable] - log_joint[:, is_scorable].max(axis=0)
            ).sum(axis=0)
            return pa.StructArray.from_arrays(
                [labels.take(best_idx), pa.array(scores)], ["lang_pred", "score"]
            )

        prediction = map_slices(
            _pad_with_spaces(),
            lambda: predict,
            "struct<lang_pred: string, score: double>",
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated."""
    examples = docs.where(isnotnull("lang")).select(
        "lang", _pad_with_spaces().alias("text")
    )
    docs_per_lang = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(docs_per_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds more than {MAX_LANGUAGES} different values."
        )
    languages = list(docs_per_lang)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
        for batch in slice_batches(batches, "text"):
            buckets, counts = count_ngrams(batch["text"])
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
                * _NUM_BUCKETS
            )
            np.add.at(
                totals, np.repeat(lang_offsets, buckets.sizes) + buckets.values, counts
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals[cells]})

    partial_counts = examples.mapInArrow(
        count_partition_ngrams, "cell bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    # Skip buckets unseen in training: they carry no signal, and smoothing them would favor the rarest language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + SMOOTHING
    counts[:, seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    doc_counts = np.array(list(docs_per_lang.values()), np.float64)
    return LanguageModel(languages, np.log(doc_counts / doc_counts.sum()), counts)


def _pad_with_spaces() -> Column:
    return concat(lit(" "), sanitize_text(), lit(" "))


def count_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the n-gram hash buckets and their counts as a sparse matrix with one row per text."""
    chars = _normalize_code_points(texts)
    rows = chars.rows(np.uint32) << BUCKET_BITS
    hashes = np.zeros(len(chars.values) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ chars.values[shift:]
        ) * _HASH_MULTIPLIER
        in_same_text = rows[: len(hashes)] == rows[shift:]
        keys.append((rows[shift:] | (hashes >> (32 - BUCKET_BITS)))[in_same_text])
    cells, counts = count_by_key(np.concatenate(keys))
    offsets = np.searchsorted(
        cells >> BUCKET_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    return Ragged((cells % _NUM_BUCKETS).astype(np.int64), offsets), counts


def _normalize_code_points(texts: pa.Array) -> Ragged:
    """Convert space-padded texts to lowercase code points, collapsing each run of non-letters to one space."""
    data = to_ragged_bytes(pc.utf8_lower(texts))
    is_letter = classify_utf8_bytes(data.values) == LETTER
    keep_mask = is_letter | shift_values(is_letter, -1)
    keep_mask[data.offsets[:-1]] = data.reduce(is_letter, np.bool_, np.logical_or)
    words = Ragged(np.where(is_letter, data.values, ord(" ")), data.offsets).keep(
        keep_mask
    )
    code_points = np.frombuffer(
        words.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return Ragged(
        code_points,
        sizes_to_offsets(pc.utf8_length(words.to_binary(pa.string())).to_numpy()),
    )
