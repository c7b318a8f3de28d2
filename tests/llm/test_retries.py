"""Check that operator output is unchanged when each task reading the corpus fails after its last batch and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dossier.llm.bpe import load_codec
from dossier.llm.decontamination import find_contamination
from dossier.llm.exact_dedup import find_exact_copies
from dossier.llm.jaccard import group_near_copies
from dossier.llm.language import fit_language_model
from dossier.llm.queries import tokenizer_file
from dossier.llm.repeats import remove_repeated_passages
from dossier.llm.token_shards import read_sequences, write_token_shards
from dossier.session import new_scratch_path
from tests.llm.corpus import (
    make_corpus_df,
    generate_text,
    collect_sorted_tuples,
    replace_words,
)


def languages(docs):
    return fit_language_model(
        docs.withColumn("lang", F.hex(col("doc_id") % 2))
    ).identify(docs)


def contamination(docs):
    return find_contamination(
        docs, docs.where("doc_id = 3").withColumnRenamed("doc_id", "item_id")
    )


def sequences(docs):
    spark = docs.sparkSession
    output_path = new_scratch_path(docs.sparkSession, "tokens")
    write_token_shards(
        docs.orderBy("doc_id"),
        load_codec(spark, tokenizer_file()),
        output_path,
        "key",
        64,
        20,
    )
    return read_sequences(spark, output_path)


@pytest.mark.parametrize(
    "operator",
    [
        languages,
        find_exact_copies,
        contamination,
        remove_repeated_passages,
        sequences,
        group_near_copies,
    ],
)
def test_task_retries_do_not_change_output(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    rows = [
        (doc_id, replace_words(generate_text(doc_id % 20, 150), [doc_id // 40]))
        for doc_id in range(60)
    ]
    docs = make_corpus_df(spark, rows).select("doc_id", "text")
    assert collect_sorted_tuples(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema))
    ) == collect_sorted_tuples(operator(docs))
