"""Predefined corpus queries with the signature ``query(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text). Each classifier excludes one fold from training and flags it as ``held_out`` in its output for
evaluation. Tokenizers are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from dossier.llm.bpe import encode_documents, load_codec
from dossier.llm.decontamination import find_contamination
from dossier.llm.exact_dedup import find_exact_copies
from dossier.llm.frames import row_key
from dossier.llm.jaccard import group_near_copies
from dossier.llm.language import fit_language_model
from dossier.llm.quality import fit_quality_model
from dossier.llm.repeats import remove_repeated_passages
from dossier.llm.shingles import SimilarityConfig
from dossier.llm.token_shards import read_sequences, write_token_shards
from dossier.llm.toxicity import ToxicityModel, fit_toxicity_model
from dossier.session import new_scratch_path
from dossier.sources.inputs import table_location

DECISION_THRESHOLD = 0.7
TOKENIZER_NAME = "byte_bpe_50k.json"
TRAINING_ORDER_KEY = "epoch-0"


class Fold(NamedTuple):
    """A hash-based split: the documents where the CRC-32 of the id string modulo ``divisor`` equals ``remainder``."""

    divisor: int
    remainder: int

    def holds(self) -> Column:
        """Return whether a row belongs to this fold. False for a null ``doc_id``."""
        return (crc32(col("doc_id").cast("string")) % self.divisor).eqNullSafe(
            self.remainder
        )


LANGUAGE_FOLD = QUALITY_FOLD = Fold(4, 2)
TOXICITY_FOLD = Fold(3, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_location(data_dir, table_name))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in a local directory, which defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.where(~TOXICITY_FOLD.holds()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_corpus_table(spark, data_dir)
    predictions = fit_language_model(docs.where(~LANGUAGE_FOLD.holds())).identify(docs)
    return predictions.select(
        "doc_id", LANGUAGE_FOLD.holds().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_copies(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and its predicted label."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return _apply_decision_threshold(
        fit_quality_model(docs, labels.where(~QUALITY_FOLD.holds())).score(docs),
        QUALITY_FOLD,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 200-byte passages, with a digest of the remaining text."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards in training order, and list every stored sequence with a digest.

    The documents are sorted first, so that the result is deterministic across clusters.
    """
    docs = read_corpus_table(spark, data_dir).orderBy(row_key())
    output_path = new_scratch_path(spark, "tokens")
    write_token_shards(
        docs, load_codec(spark, tokenizer_file()), output_path, TRAINING_ORDER_KEY
    )
    return (
        read_sequences(spark, output_path)
        .withColumn("tokens_sha256", sha2("tokens", 256))
        .drop("tokens")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir)
    encoded = encode_documents(
        docs, load_codec(spark, tokenizer_file(), docs), packed_as="<u4"
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = read_corpus_table(spark, data_dir)
    return _apply_decision_threshold(
        train_toxicity_model(docs, data_dir).score(docs), TOXICITY_FOLD
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return group_near_copies(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )


def _apply_decision_threshold(scores: DataFrame, fold: Fold) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", fold.holds().alias("held_out"), "score", predicted.alias("predicted")
    )
