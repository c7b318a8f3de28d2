"""Join documents with binary labels for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from dossier.llm.frames import CheckpointedTable, matching, written


def deduplicate_labels(labels: DataFrame, label_col: str) -> CheckpointedTable:
    """Return one boolean ``label`` per ``doc_id``. Nulls are dropped, and conflicting labels resolve to positive."""
    valid_df = labels.select(
        col("doc_id").cast("bigint"), (col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    return written(valid_df.groupBy("doc_id").agg(F.max("label").alias("label")))


def join_labels(docs: DataFrame, labels: CheckpointedTable) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the labeled documents."""
    return matching(docs.select(col("doc_id").cast("bigint"), "text"), labels, "doc_id")


def collect_training_sample(
    docs: DataFrame, labels: CheckpointedTable, features: Column, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of at most ``max_rows`` documents, sampled by a hash of their id."""
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)
    if labels.rows > max_rows:
        labels = written(labels.frame.where(sample_key < max_rows / labels.rows))
    labeled_df = join_labels(docs, labels).select(
        sample_key.alias("draw"), features.alias("features"), "label"
    )
    sample = labeled_df.orderBy("draw", "features").limit(max_rows).toArrow()
    values = sample["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(sample), -1 if len(sample) else 0), sample[
        "label"
    ].to_numpy().astype(np.float64)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
