"""Byte-level BPE encoding and decoding of a corpus, with a transducer lexicon of its frequent words.

Spark counts the words in the corpus. The most frequent ones are encoded once and compiled into a lexicon file, which
every executor fetches and memory-maps. Encoding then needs no shuffle: the distinct words of a batch are looked up in
the transducer together, and BPE merges run only on the misses. The lexicon only affects performance; the ids always
match exact BPE.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, octet_length

from dossier.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    to_ragged_items,
    slice_batches,
    iter_row_slices,
)
from dossier.llm.frames import map_slices, most_frequent, sanitize_text
from dossier.llm.lexicon import Lexicon, compile_lexicon, open_lexicon
from dossier.llm.vocabulary import Vocabulary, parse_vocabulary
from dossier.session import new_scratch_path
from dossier.sources.folders import Folder

MAX_LEXICON_WORDS = 200_000
MAX_LEXICON_WORD_LENGTH = 48


@dataclass(frozen=True)
class Codec:
    """Column functions to encode and decode text, matching the ``tokenizers`` library with no special tokens added."""

    vocabulary: Vocabulary
    shared_vocabulary: Broadcast
    lexicon_name: str

    def encode(self, text: Column | str, packed_as: str | None = None) -> Column:
        """Encode the full text to token ids. Null or empty text has none; special tokens in the text get their own ids.

        Returns an array, or a single binary value if ``packed_as`` is a numpy dtype such as ``<u2``.
        """
        return self._coded(text, packed_as, decoding=False)["ids"]

    def round_trip(self, text: Column | str, packed_as: str | None = None) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids``, ``n_tokens`` and ``decoded``."""
        return self._coded(text, packed_as, decoding=True)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens. Null and unknown ids are skipped."""
        vocab_broadcast = self.shared_vocabulary

        def decode_slice(id_lists: pa.Array) -> pa.Array:
            return Vocabulary(*vocab_broadcast.value).spell(
                to_ragged_items(id_lists, for_null=-1)
            )

        return map_slices(coalesce(ids, array()), lambda: decode_slice, "string")

    def encoder(self) -> Callable[[pa.Array], Iterator[Ragged]]:
        """Return ``encode_texts`` bound to this vocabulary and lexicon, as a closure that can be sent to tasks."""
        vocab_broadcast = self.shared_vocabulary
        name = self.lexicon_name
        return lambda texts: encode_texts(
            texts,
            Vocabulary(*vocab_broadcast.value),
            open_lexicon(SparkFiles.get(name)),
        )

    def _coded(
        self, text: Column | str, packed_as: str | None, decoding: bool
    ) -> Column:
        if packed_as and self.vocabulary.size - 1 > np.iinfo(packed_as).max:
            raise ValueError(
                f"{self.vocabulary.size} ids don't fit the type {packed_as}."
            )
        encode = self.encoder()
        vocab_broadcast = self.shared_vocabulary

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in chain.from_iterable(map(encode, batches)):
                encoded = (
                    Ragged(ids.values.astype(packed_as), ids.offsets).to_binary()
                    if packed_as
                    else ids.to_lists()
                )
                decoded = (
                    Vocabulary(*vocab_broadcast.value).spell(ids)
                    if decoding
                    else pa.nulls(ids.height, pa.string())
                )
                yield pa.StructArray.from_arrays(
                    [encoded, ids.sizes, decoded], ["ids", "n_tokens", "decoded"]
                )

        schema = f"struct<ids: {'binary' if packed_as else 'array<int>'}, n_tokens: bigint, decoded: string>"
        return arrow_udf(encode_batches, schema)(sanitize_text(text))


def load_codec(
    spark: SparkSession,
    tokenizer_file: str,
    docs: DataFrame | None = None,
    max_words: int = MAX_LEXICON_WORDS,
) -> Codec:
    """Load a codec from a local tokenizer file, with a lexicon of up to ``max_words`` frequent words from ``docs``."""
    vocabulary = parse_vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocab_broadcast = spark.sparkContext.broadcast(tuple(vocabulary))
    words = (
        pa.array([], pa.binary())
        if docs is None
        else _frequent_words(docs, vocab_broadcast, max_words)
    )
    entries = dict(
        zip(
            words.to_pylist(),
            vocabulary.merge(to_ragged_bytes(words)).to_lists().to_pylist(),
        )
    )
    lexicon_path = new_scratch_path(spark, "lexicon")
    Folder(spark, lexicon_path).write_once("", compile_lexicon(entries))
    spark.sparkContext.addFile(lexicon_path)
    return Codec(vocabulary, vocab_broadcast, lexicon_path.rpartition("/")[2])


def encode_documents(
    docs: DataFrame, codec: Codec, packed_as: str | None = None
) -> DataFrame:
    """Encode each row, returning ``doc_id``, the token ``ids``, ``n_tokens`` and the text ``decoded`` from the ids.

    Null or empty text has no ids and decodes to an empty string. Long texts are not truncated. Duplicate rows are each
    encoded, other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", codec.round_trip("text", packed_as).alias("coded")
    ).select("doc_id", "coded.*")


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon
) -> Iterator[Ragged]:
    """Yield the token ids for a batch of texts, slice by slice. Each distinct word in the batch is encoded once."""
    words, word_offsets = [], []
    for data in (to_ragged_bytes(texts[rows]) for rows in iter_row_slices(texts)):
        slice_words = vocabulary.split(data)
        words.append(slice_words.to_binary())
        word_offsets.append(np.searchsorted(slice_words.offsets, data.offsets))
    dict_encoded = (
        pa.chunked_array(words, pa.binary()).dictionary_encode().combine_chunks()
    )
    distinct = dict_encoded.dictionary
    indices = dict_encoded.indices
    chunks = [
        _encode_words(to_ragged_bytes(distinct[rows]), vocabulary, lexicon)
        for rows in iter_row_slices(distinct)
    ]
    packed_ids = pa.chunked_array(chunks, pa.binary()).combine_chunks()
    for offsets in word_offsets:
        ids = to_ragged_bytes(packed_ids.take(indices[: offsets[-1]]))
        indices = indices[offsets[-1] :]
        yield Ragged(ids.values.view(np.int32), ids.offsets[offsets] // 4)


def _encode_words(words: Ragged, vocabulary: Vocabulary, lexicon: Lexicon) -> pa.Array:
    cached_ids = lexicon.look_up(words)
    misses = np.flatnonzero(cached_ids.sizes == 0)
    indices = np.arange(words.height)
    indices[misses] = words.height + np.arange(len(misses))
    return pa.concat_arrays(
        [cached_ids.to_binary(), vocabulary.merge(words.take(misses)).to_binary()]
    ).take(indices)


def _frequent_words(
    docs: DataFrame, vocab_broadcast: Broadcast, limit: int
) -> pa.Array:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocab_broadcast.value)
        for batch in batches:
            words = [
                vocabulary.split(to_ragged_bytes(chunk["text"])).to_binary()
                for chunk in slice_batches([batch], "text")
            ]
            yield pa.RecordBatch.from_struct_array(
                pc.value_counts(pa.chunked_array(words, pa.binary()))
            )

    counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "values binary, counts bigint"
    )
    short_words_df = counts_df.toDF("word", "count").where(
        octet_length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    return most_frequent(short_words_df, "word", limit)
