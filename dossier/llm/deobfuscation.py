"""Restore words obfuscated by leetspeak, spacing or repeated letters, using a noisy-channel model.

The channel model gives the candidate decodings of each character and their costs. A character language model fitted on
the corpus scores the candidates, and the Viterbi algorithm finds the best path through the resulting lattice. Most text
is unambiguous, so only potentially obfuscated spans are decoded, and each task keeps an LRU cache of the results.
"""

import math
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.arrays import (
    LETTER,
    NUMBER,
    to_ragged_bytes,
    classify_utf8_bytes,
    is_any_of,
    find_runs,
    shift_values,
    slice_batches,
)
from dossier.llm.frames import sanitize_text

# Leetspeak characters mapped to the letters they replace, and separators inserted between letters to break up a word.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
JOINERS = ".-_~"

# Channel costs, as negative log probabilities. A literal digit is one of ten equally likely values.
LOOKALIKE_COST = 1.5
REPETITION_COST = 2.0
SPACING_COST = 0.2
DIGIT_COST = math.log(10)

# The model predicts a symbol from the previous three. The 32 symbols are a word boundary, a to z, a digit, and
# four classes of other letters, so the cost table has a fixed size of 4 MB.
ORDER = 4
_BITS_PER_SYMBOL = 5
_GAP, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_NUM_CONTEXTS = 1 << _BITS_PER_SYMBOL * (ORDER - 1)

SPAN_CACHE_SIZE = 50_000
MAX_CACHED_SPAN_LENGTH = 64

# One possible decoding of a run of identical characters: (text, encoded symbols, channel cost).
DecodingCandidate = tuple[str, bytes, float]


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model with Witten-Bell smoothing and return its cost table. The corpus may be empty."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_CONTEXTS << _BITS_PER_SYMBOL, np.int64)
        for batch in slice_batches(batches, "text"):
            symbols = _encode_symbols(
                to_ragged_bytes(_prepare_texts(batch["text"])).values
            )
            ngrams = symbols.astype(np.int32)
            for lag in range(1, ORDER):
                ngrams[lag:] |= (
                    symbols[:-lag].astype(np.int32) << _BITS_PER_SYMBOL * lag
                )
            np.add.at(totals, ngrams, 1)
        observed = np.flatnonzero(totals)
        yield pa.record_batch({"gram": observed, "count": totals[observed]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((1 << _BITS_PER_SYMBOL,) * ORDER)
    counts.flat[total_counts["gram"].to_numpy()] = total_counts["count"].to_numpy()
    probabilities = np.full(1 << _BITS_PER_SYMBOL, 1 / (1 << _BITS_PER_SYMBOL))
    for backoff in reversed(range(ORDER)):
        marginals = counts.sum(axis=tuple(range(backoff)))
        num_types = np.maximum(np.count_nonzero(marginals, axis=-1, keepdims=True), 1)
        probabilities = (marginals + num_types * probabilities) / (
            marginals.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probabilities).astype(np.float32).ravel()


class Deobfuscator:
    """Decodes obfuscated text using the cost table from ``fit_character_model``."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._restored = _cache_short_spans(
            lambda span: self.best_reading(span.decode()).encode()
        )
        self._readings = _cache_short_spans(readings)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each suspect span with its most likely decoding."""
        data = to_ragged_bytes(_prepare_texts(texts))
        starts, ends = _find_suspect_spans(data.values)
        content = data.values.tobytes()
        spans = list(zip(starts.tolist(), ends.tolist()))
        offsets = data.offsets.tolist()
        span_offsets = np.searchsorted(starts, data.offsets).tolist()
        restored = []
        for row in range(data.height):
            pieces, cursor = [], offsets[row]
            for start, end in spans[span_offsets[row] : span_offsets[row + 1]]:
                pieces += content[cursor:start], self._restored(content[start:end])
                cursor = end
            restored.append(b"".join([*pieces, content[cursor : offsets[row + 1] - 1]]))
        return pa.array(restored, pa.string())

    def best_reading(self, span: str) -> str:
        """Return the Viterbi decoding of a span, assuming a word boundary on each side."""
        costs = self._costs
        symbol_mask = (1 << _BITS_PER_SYMBOL) - 1
        lattice = [self._readings(run[0]) for run in re.finditer(r"(.)\1*", span)]
        # Best path to each model context, stored as (cost, backpointer chain of decoded pieces).
        paths = {_GAP: (0.0, None)}
        for candidates in [*lattice, [("", bytes([_GAP]), 0.0)]]:
            next_paths = {}
            for text, symbols, channel_cost in candidates:
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        if symbol != _GAP or context & symbol_mask != _GAP:
                            ngram = context << _BITS_PER_SYMBOL | symbol
                            cost = cost + costs[ngram]
                            context = ngram % _NUM_CONTEXTS
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (text, backpointer)
            paths = next_paths
        pieces, (_, backpointer) = [], min(paths.values(), key=lambda path: path[0])
        while backpointer:
            text, backpointer = backpointer
            pieces.append(text)
        return "".join(reversed(pieces))


def readings(run: str) -> list[DecodingCandidate]:
    """Return the candidate decodings of a run of one character. The literal run comes first and wins ties."""
    character = run[0]
    costs = {run: DIGIT_COST * len(run) * character.isdigit()}
    if character in JOINERS + " *":
        costs[""] = SPACING_COST + LOOKALIKE_COST * (character == "*")
    for letter in character if character.isalpha() else LOOKALIKES.get(character, ""):
        for count in range(1, min(len(run), 2) + 1):
            cost = LOOKALIKE_COST * (letter != character) + REPETITION_COST * (
                count < len(run)
            )
            costs.setdefault(letter * count, cost)
    return [
        (text, _encode_symbols(np.frombuffer(text.encode(), np.uint8)).tobytes(), cost)
        for text, cost in costs.items()
    ]


def _cache_short_spans(func: Callable) -> Callable:
    cached = lru_cache(SPAN_CACHE_SIZE)(func)
    return lambda span: (
        cached(span) if len(span) <= MAX_CACHED_SPAN_LENGTH else func(span)
    )


def _prepare_texts(texts: pa.Array) -> pa.Array:
    """Lowercase each text and append a newline so that words and spans cannot cross text boundaries."""
    return pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", "\n")


def _byte_to_symbol(byte: int) -> int:
    if byte >= 0x80:
        return _OTHER_LETTERS + byte % 4
    return _DIGIT if chr(byte).isdigit() else string.ascii_lowercase.find(chr(byte)) + 1


_SYMBOLS = bytes(map(_byte_to_symbol, range(256)))


def _encode_symbols(data: np.ndarray) -> np.ndarray:
    """Encode lowercase UTF-8 as one symbol per character, using its last byte. Separator runs collapse to one gap."""
    char_classes = classify_utf8_bytes(data)
    in_gap = (char_classes != LETTER) & (char_classes != NUMBER)
    symbols = np.frombuffer(data.tobytes().translate(_SYMBOLS), np.uint8) * ~in_gap
    return symbols[
        in_gap & ~shift_values(in_gap, -1)
        | ~in_gap & (shift_values(data, 1) & 0xC0 != 0x80)
    ]


def _find_suspect_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words with leetspeak, joiners, repeated letters or spacing l i k e this.

    As in the lattice, a run of one character counts as one position, regardless of its byte length. Only leetspeak
    characters are counted individually.
    """
    codepoints = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    offsets = np.flatnonzero(data & 0xC0 != 0x80)
    leet_chars = "".join(LOOKALIKES).encode()
    is_run_start = (codepoints != shift_values(codepoints, -1)) | is_any_of(
        data[offsets], leet_chars
    )
    offsets = offsets[is_run_start]
    repeated = (codepoints == shift_values(codepoints, 1))[is_run_start]
    lead_bytes = data[offsets]
    letter = classify_utf8_bytes(data)[offsets] == LETTER
    leet = is_any_of(lead_bytes, leet_chars)
    word_char = letter | leet
    after_char = shift_values(word_char, -1)
    before_char = shift_values(word_char, 1)
    isolated = word_char & ~after_char & ~before_char
    gap = (
        (lead_bytes == ord(" "))
        & shift_values(isolated, -1)
        & shift_values(isolated, 1)
    )
    spaced = gap & (shift_values(gap, -2) | shift_values(gap, 2))
    joiner = is_any_of(lead_bytes, JOINERS.encode()) & after_char & before_char
    # At the end of a word, most leetspeak symbols are just punctuation, and three in a row are treated as decorative.
    trailing = (
        is_any_of(lead_bytes, b"013456789@$")
        & shift_values(letter, -1)
        & ~(before_char & shift_values(leet, 2))
    )
    hits = np.flatnonzero(
        (leet | joiner | spaced) & shift_values(letter, 1)
        | trailing
        | letter & repeated
    )
    in_span = word_char | joiner | spaced
    starts, ends = find_runs(in_span, np.array([0]))
    span_indices = np.unique(np.searchsorted(starts, hits, "right") - 1)
    bounds = np.append(offsets, len(data))
    return bounds[starts[span_indices]], bounds[ends[span_indices]]
