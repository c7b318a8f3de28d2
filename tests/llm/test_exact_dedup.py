import hashlib
import re
from collections import defaultdict

from pyspark.sql.functions import col, xxhash64

from dossier.llm.bloom import build_duplicate_filter
from dossier.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from dossier.llm.frames import written
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b"),
    (2, "a \v\fb"),
    (3, "\ta b\n"),
    (None, " a b "),
    (4, "a\xa0b"),
    (5, "A b"),
    *((doc_id, "the most popular text") for doc_id in range(1000, 1500)),
    *((doc_id, generate_text(doc_id, 5)) for doc_id in range(2000, 3000)),
]


def groups():
    """Group the rows by digest, with the row that deduplication keeps first in each group."""
    rows_by_digest = defaultdict(list)
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        rows_by_digest[
            hashlib.sha256(re.sub("[ \t-\r]", "", text or "").encode()).hexdigest()
        ].append((doc_id, text))
    return rows_by_digest


def test_reports_duplicate_group_for_every_row(spark, either_way):
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in groups().items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert collect_sorted_tuples(
        find_exact_copies(make_corpus_df(spark, ROWS))
    ) == sort_rows(expected)


def test_keeps_one_row_per_duplicate_group(spark, either_way):
    docs = make_corpus_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        rows[0] for rows in groups().values()
    )


def test_duplicate_filter_has_few_false_positives(spark):
    hashes = written(
        spark.range(20_000).select(xxhash64(col("id") % 19_000).alias("hash"))
    )
    candidates_df, unique_df = build_duplicate_filter(hashes, col("hash")).split(
        hashes.frame, col("hash")
    )
    assert 2000 <= candidates_df.count() < 2020
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_plan_has_no_python_udfs(spark):
    for result in (
        find_exact_copies(make_corpus_df(spark, ROWS[:3])),
        drop_exact_duplicates(make_corpus_df(spark, ROWS[:3])),
    ):
        assert not re.search(
            "Python|Arrow|Pandas",
            result._jdf.queryExecution().executedPlan().toString(),
        )


def test_empty_table(spark):
    assert (
        find_exact_copies(make_corpus_df(spark, [])).count()
        == drop_exact_duplicates(make_corpus_df(spark, [])).count()
        == 0
    )
