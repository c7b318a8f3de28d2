"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ka lo mi nu pe ra si to vu we ya zo".split()

# Column names that collide with the operators' internal columns or otherwise need special handling.
CONFLICTING_COLUMN_NAMES = """
    row doc key hash rank digest data page words score label ids size node target guess cut group range salt count a.b
""".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate a text of ``num_words`` random words with few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text, positions, prefix="changed"):
    """Replace each word at ``positions`` with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_corpus_df(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    docs = spark.createDataFrame(table).repartition(num_partitions)
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs.select(
        "*", *extra_columns, create_map(lit("k"), lit(1)).alias("unorderable")
    )


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)


# Null and duplicate IDs, duplicate rows, texts without words, non-Latin scripts, and very long texts and words.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "1234 ... !!!"),
    (904, "x"),
    (905, "\x00naïve 東京 😀 İ ǅ"),
    (906, generate_text("twice", 60)),
    (906, generate_text("twice", 60)),
    (907, generate_text("one id", 50)),
    (907, generate_text("same id", 50)),
    (None, generate_text("no id", 50)),
    (-(2**63), generate_text("long", 170_000)),
    (2**63 - 1, "z" * 30_000),
]
