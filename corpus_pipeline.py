"""Convert raw documents to token ids: filter toxic text, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the data directory, which also contains the ``labels``
and ``benchmark`` tables. Every stage except the last returns the retained documents with their schema unchanged.

Null and empty texts are treated as duplicates, so one is retained, and it encodes to no ids. Duplicate rows are
dropped. Long texts are not truncated, extra columns pass through regardless of name, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from dossier.llm.bpe import encode_documents, load_codec
from dossier.llm.decontamination import drop_contaminated
from dossier.llm.exact_dedup import drop_exact_duplicates
from dossier.llm.jaccard import drop_near_duplicates
from dossier.llm.queries import read_corpus_table, tokenizer_file, train_toxicity_model
from dossier.llm.shingles import SimilarityConfig
from dossier.operators.skew import removing_steps
from dossier.session import scratch_root
from dossier.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and the labels in ``sf_dir``, then drop the documents it scores as toxic."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates (Jaccard similarity >= 0.8 over 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 13-gram with a benchmark item, allowing up to two substitutions."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with BPE, returning ``doc_id``, ``ids``, ``n_tokens`` and the text ``decoded`` from the ids."""
    return encode_documents(docs, load_codec(spark, tokenizer_file(), docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared checkpoint directory, read back, and deleted once the next completes.
    """
    docs = read_corpus_table(spark, sf_dir)
    checkpoint_dir = Folder(spark, scratch_root(spark))
    previous_path = None
    for name, stage in STAGES:
        output_path = checkpoint_dir.fresh(name)
        with removing_steps():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        if previous_path:
            checkpoint_dir.discard(previous_path)
        docs = spark.read.parquet(output_path)
        previous_path = output_path
    return docs
