"""The built-in profile embedding."""

from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from dossier.functions.text import lexemes

DIMENSIONS = 256

# Work-related columns only. Name, gender and profile URL are excluded so they don't affect similarity.
EMBEDDED_COLUMNS = (
    "current_title",
    "current_title_from_workexp",
    "current_company",
    "skills",
    "about_me",
    "past_experience",
)


def hashed_embedding(rows: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``embedding``: the row's hashed, L2-normalized term frequencies, or all zeros if it has no terms.

    No model is fitted, so vectors are comparable across runs. Their dot product equals their cosine similarity.
    """
    stop_words = frozenset(StopWordsRemover.loadDefaultStopWords("english"))
    tokenized = rows.withColumn(
        "terms", lexemes(concat_ws(" ", *EMBEDDED_COLUMNS), stop_words)
    )
    hashed = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=dimensions
    ).transform(tokenized)
    scaled = Normalizer(inputCol="hashed", outputCol="scaled").transform(hashed)
    return scaled.withColumn(
        "embedding", vector_to_array(col("scaled"), "float32")
    ).drop("terms", "hashed", "scaled")
