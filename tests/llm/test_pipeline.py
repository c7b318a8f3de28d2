import duckdb
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from dossier.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    replace_words,
)

BENCHMARK_ITEM = generate_text("benchmark", 20)


def write_input_tables(spark, data_dir, rows, labels):
    make_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_rows(spark, tmp_path, tokenizer):
    clean_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100)]
    # The insults are synthetic test data.
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 50)} idiot moron")
        for doc_id in range(100, 130)
    ]
    dropped_by_stage = [
        [*toxic_rows, (200, f"{generate_text(200, 50)} 1d10t, m o r o n")],
        [
            (201, clean_rows[1][1].replace(" ", "\n")),
            *EDGE_CASE_ROWS[:2],
            EDGE_CASE_ROWS[6],
        ],
        [(202, replace_words(clean_rows[2][1], [50]))],
        [(203, f"{generate_text(203, 80)} {replace_words(BENCHMARK_ITEM, [4, 12])}")],
    ]
    retained_rows = [*clean_rows, *EDGE_CASE_ROWS[2:6], *EDGE_CASE_ROWS[7:]]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        sum(dropped_by_stage, retained_rows),
        [(doc_id, int(doc_id >= 100)) for doc_id in range(130)],
    )
    docs = input_df = queries.read_corpus_table(spark, data_dir)
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes and collect_sorted_tuples(
            docs, "doc_id", "text"
        ) == sort_rows(sum(dropped_by_stage[stage_number:], retained_rows))
    expected = [
        (doc_id, tokenizer.encode(text).ids, text) for doc_id, text in retained_rows
    ]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids", "decoded"
    ) == sort_rows(expected)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_copy_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact_copies", "near_copy_groups"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert collect_sorted_tuples(query(spark, sample_dir)) == sort_rows(
            connection.sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.document_languages, queries.LANGUAGE_FOLD),
        (queries.quality_scores, queries.QUALITY_FOLD),
        (queries.toxicity_scores, queries.TOXICITY_FOLD),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, query, fold
):
    corrupted_labels = {
        "documents": {"lang": lit("xx")},
        "labels": {name: 1 - col(name) for name in ("quality", "toxic")},
    }
    for table, columns in corrupted_labels.items():
        overrides = {
            name: when(fold.holds(), wrong_label).otherwise(col(name))
            for name, wrong_label in columns.items()
        }
        df = queries.read_corpus_table(spark, sample_dir, table)
        df.withColumns(overrides).write.parquet(f"{tmp_path}/{table}.parquet")
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == collect_sorted_tuples(
        query(spark, sample_dir)
    )
