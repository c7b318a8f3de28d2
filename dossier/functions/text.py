"""Search vectors and posting lists. Spark has no built-in stemmer, so text is analyzed in Python UDFs.

Arrow batches are processed in slices: each slice is tokenized on ASCII separators and dictionary-encoded, so Python
analyzes each distinct token once rather than every occurrence. No shuffle is needed. Tokenizing in Spark and joining
to a stemmed vocabulary would instead shuffle every word of every document twice.

Tokenized text takes many times its original memory, so slices are sized in bytes and tokenized one at a time.
"""

import re
import sys
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    exists,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from dossier.functions import stemmer, words
from dossier.functions.documents import parse_large_json

# Pickle these modules by value with the UDFs, so executors don't need the package installed.
for _module in (stemmer, words, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

SLICE_BYTES = 512 * 1024
ANALYZER_CACHE_SIZE = 200_000
MARKUP_TAG = r"</?[A-Za-z][^<>@]*+>"
_WORD_CHARACTERS = r"\p{L}\p{Nd}"
_CACHEABLE_TOKEN = re.compile(r"[^0-9]{0,48}+")

Analyzer = Callable[[str], list[str | None]]


def lexemes(
    text: Column | str, stop_words: Collection[str], *, json_escapes: bool = False
) -> Column:
    """Return the distinct lexemes of a text in code-point order, or an empty array for null input.

    Set ``json_escapes`` to decode JSON escapes first, as needed for raw documents.
    """
    return make_lexeme_udf(stop_words, json_escapes=json_escapes)(text)


def make_lexeme_udf(
    stop_words: Collection[str], *, json_escapes: bool = False
) -> Callable[[Column | str], Column]:
    """Create the UDF used by ``lexemes``, which can also be registered for SQL."""

    def extract_lexemes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyze = _make_cached_analyzer(words.plain_lexemes, stop_words)
        for texts in _slice_batches(batches):
            occurrences = _find_occurrences(
                _pieces(texts, json_escapes), analyze
            ).without_stop_words()
            rows, ranks = _distinct_pairs(occurrences.rows, occurrences.ranks)
            yield _group_into_lists(
                rows, occurrences.vocabulary.take(ranks), len(texts)
            )

    return arrow_udf(extract_lexemes, "array<string>")


def has_lexeme(document: Column | str, stop_words: Collection[str]) -> Column:
    """Check whether a raw document's search vector would be non-empty. Needs no stemming, so it avoids a Python UDF.

    The check nearly always short-circuits on the first word. Otherwise it decodes escapes and scans all words.
    """

    def is_indexable(word: Column) -> Column:
        return ~lower(word).isin(["", *sorted(filter(None, stop_words))])

    first_word = regexp_extract(
        document, rf"\A[^\\{_WORD_CHARACTERS}]*+([{_WORD_CHARACTERS}]++)(?!\\)", 1
    )
    # Replace all JSON string syntax except Unicode escapes with spaces, so Spark can decode the text as a JSON string.
    sanitized = regexp_replace(
        document, r'\\["\\/bfnrt]|\\(?!u\p{XDigit}{4})|["\p{Cntrl}]', " "
    )
    decoded = parse_large_json(
        concat(lit('["'), sanitized, lit('"]')), "array<string>"
    )[0]
    all_words = regexp_extract_all(decoded, lit(f"[{_WORD_CHARACTERS}]++"), 0)
    return isnotnull(document) & (
        is_indexable(first_word) | exists(all_words, is_indexable)
    )


def lexeme_positions(document: Column | str, stop_words: Collection[str]) -> Column:
    """Return a raw document's lexemes in code-point order with their word positions, using the full token grammar.

    Positions are 1-based; stop words occupy a position, markup tags don't.
    """

    def extract_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyze = _make_cached_analyzer(words.grammar_lexemes, stop_words)
        for texts in _slice_batches(batches):
            occurrences = _find_occurrences(
                _pieces(texts, True, keep=words.TOKEN_PUNCTUATION), analyze
            )
            row_offsets = np.searchsorted(occurrences.rows, np.arange(len(texts)))
            positions = (
                np.arange(1, len(occurrences.rows) + 1) - row_offsets[occurrences.rows]
            )[occurrences.ranks >= 0]
            rows, ranks, vocabulary = occurrences.without_stop_words()
            order = np.argsort(_pack_pairs(rows, ranks), kind="stable")
            is_run_start = _run_starts(_pack_pairs(rows, ranks)[order])
            first_indices = order[is_run_start]
            position_lists = _group_into_lists(
                np.cumsum(is_run_start) - 1,
                pa.array(positions[order], pa.int32()),
                len(first_indices),
            )
            fields = [vocabulary.take(ranks[first_indices]), position_lists]
            yield _group_into_lists(
                rows[first_indices],
                pa.StructArray.from_arrays(fields, ["lexeme", "positions"]),
                len(texts),
            )

    text_without_tags = regexp_replace(document, MARKUP_TAG, " ")
    return arrow_udf(
        extract_positions, "array<struct<lexeme: string, positions: array<int>>>"
    )(text_without_tags)


def build_inverted_index(
    texts: DataFrame, stop_words: Collection[str], raw_documents: Collection[str]
) -> DataFrame:
    """Build posting lists (``field``, ``lexeme``, ``keys``) from a key column followed by one text column per field.

    Each Arrow batch is indexed independently, so posting lists are bounded by the batch size and a common lexeme
    has many lists. JSON escapes are decoded in the columns named in ``raw_documents``.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        analyze = _make_cached_analyzer(words.plain_lexemes, stop_words)
        for batch in batches:
            for field in batch.column_names[1:]:
                vocabulary, postings = _build_row_postings(
                    batch[field], field in raw_documents, analyze
                )
                for lexeme_slice, keys in _map_postings_to_keys(postings, batch[0]):
                    fields = pa.repeat(field, len(keys))
                    yield pa.record_batch(
                        {
                            "field": fields,
                            "lexeme": vocabulary[lexeme_slice],
                            "keys": keys,
                        }
                    )

    return texts.mapInArrow(
        index_batches, "field string, lexeme string, keys array<string>"
    )


class _Occurrences(NamedTuple):
    """The word occurrences of a slice in document order, as row indices and ranks in the sorted vocabulary."""

    rows: np.ndarray
    ranks: np.ndarray
    vocabulary: pa.Array

    def without_stop_words(self) -> "_Occurrences":
        """Filter out stop words, which have rank -1."""
        is_lexeme = self.ranks >= 0
        return self._replace(rows=self.rows[is_lexeme], ranks=self.ranks[is_lexeme])


def _make_cached_analyzer(analyze: Callable, stop_words: Collection[str]) -> Analyzer:
    """Wrap an analyzer in an LRU cache. Ids, numbers and long tokens rarely repeat, so they skip it to save memory."""
    uncached = partial(analyze, stop_words=frozenset(stop_words))
    cached = lru_cache(ANALYZER_CACHE_SIZE)(uncached)
    return lambda token: (
        cached(token) if _CACHEABLE_TOKEN.fullmatch(token) else uncached(token)
    )


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in _slices_by_size(_byte_lengths(texts))
    )


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _slices_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Split items into consecutive slices of at most ``SLICE_BYTES``. An oversized item gets its own slice."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop_within_limit = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + SLICE_BYTES, side="right"
        )
        stop = max(start + 1, int(stop_within_limit))
        yield slice(start, stop)
        start = stop


def _pieces(texts: pa.Array, json_escapes: bool, keep: str = "") -> pa.Array:
    """Tokenize each text by splitting on non-alphanumeric ASCII characters, except the punctuation in ``keep``."""
    table = bytes(
        byte if byte > 127 or chr(byte).isalnum() or chr(byte) in keep else ord(" ")
        for byte in range(256)
    )
    preprocess = words.decode_escapes if json_escapes else str
    normalized = [
        preprocess(text or "").encode(errors="replace").translate(table)
        for text in texts.to_pylist()
    ]
    return pc.ascii_split_whitespace(pa.array(normalized, pa.large_string()))


def _find_occurrences(tokens: pa.Array, analyze: Analyzer) -> _Occurrences:
    encoded = tokens.flatten().dictionary_encode()
    analyzed = pa.array(
        [analyze(token) for token in encoded.dictionary.to_pylist()],
        pa.list_(pa.string()),
    )
    vocabulary = analyzed.flatten().unique().drop_null().sort()
    token_ranks = pc.index_in(analyzed.flatten(), vocabulary).fill_null(-1)
    ranks = pa.ListArray.from_arrays(analyzed.offsets, token_ranks).take(
        encoded.indices
    )
    rows = pc.list_parent_indices(tokens).take(pc.list_parent_indices(ranks))
    return _Occurrences(rows.to_numpy(), ranks.flatten().to_numpy(), vocabulary)


def _build_row_postings(
    texts: pa.Array, json_escapes: bool, analyze: Analyzer
) -> tuple[pa.Array, pa.Array]:
    """Return the sorted lexemes of a batch and a posting list of row indices for each.

    Posting lists are merged across slices, so slicing doesn't fragment the index.
    """
    vocabularies, slice_postings = [], []
    for row_slice in _slices_by_size(_byte_lengths(texts)):
        occurrences = _find_occurrences(
            _pieces(texts[row_slice], json_escapes), analyze
        ).without_stop_words()
        ranks, rows = _distinct_pairs(occurrences.ranks, occurrences.rows)
        vocabularies.append(occurrences.vocabulary)
        slice_postings.append(
            _group_into_lists(
                ranks,
                pa.array(rows + row_slice.start, pa.int32()),
                len(occurrences.vocabulary),
            )
        )
    all_lexemes = pa.chunked_array(vocabularies, pa.string()).combine_chunks()
    order = pc.sort_indices(all_lexemes)
    runs = pc.run_end_encode(all_lexemes.take(order))
    postings = (
        pa.chunked_array(slice_postings, pa.list_(pa.int32()))
        .combine_chunks()
        .take(order)
    )
    offsets = postings.offsets.take(np.append(0, runs.run_ends))
    return runs.values, pa.ListArray.from_arrays(offsets, postings.values)


def _map_postings_to_keys(
    postings: pa.Array, keys: pa.Array
) -> Iterator[tuple[slice, pa.Array]]:
    """Map row indices to keys, one slice at a time to bound memory, since each key appears in many posting lists."""
    lengths = postings.value_lengths().to_numpy().astype(np.int64)
    for lexeme_slice in _slices_by_size(lengths * _byte_lengths(keys).max(initial=1)):
        rows = postings[lexeme_slice]
        yield lexeme_slice, _group_into_lists(
            pc.list_parent_indices(rows).to_numpy(),
            keys.take(rows.flatten()),
            len(rows),
        )


def _pack_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack pairs of small integers into int64 values that preserve their sort order."""
    return major.astype(np.int64, copy=False) << 32 | minor


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(_pack_pairs(major, minor))
    pairs = pairs[_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=-1) != 0


def _group_into_lists(
    parent_indices: np.ndarray, values: pa.Array, count: int
) -> pa.Array:
    """Group values into ``count`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32), values
    )
