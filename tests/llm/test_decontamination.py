import random
import re
from itertools import combinations

import pytest

from dossier.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    replace_words,
)

BENCHMARK_ITEMS = [
    (1, generate_text("a", 13)),
    (2, generate_text("b", 40)),
    (3, generate_text("c", 9)),
    (4, generate_text("d", 6)),
    (5, None),
    (6, ""),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def make_contaminated_rows():
    rng, (exact, long, short, tiny) = random.Random(0), (
        text for _, text in BENCHMARK_ITEMS[:4]
    )
    passages = [
        replace_words(exact, positions)
        for count in (0, 1, 2)
        for positions in combinations(range(13), count)
    ]
    passages += [
        replace_words(long, rng.sample(range(40), rng.randrange(6, 24)))
        for _ in range(60)
    ]
    passages += [
        replace_words(exact, (0, 1, 2)),
        short,
        replace_words(short, (8,)),
        tiny,
        f"{short} {long}",
    ]
    passages += [
        exact.upper().replace(" ", "”,\n“"),
        " ".join(long.split()[5:17]),
        " ".join(long.split()[5:18]),
    ]
    return [
        (n, f"{generate_text(n, n % 9)} {passage} {generate_text(-n, n % 4)}")
        for n, passage in enumerate(passages)
    ]


def brute_force_contamination(doc_id, text):
    words = re.findall(r"\w+", text.lower())
    matches = []
    for item_id, item in BENCHMARK_ITEMS[:3]:
        item = item.split()
        length = min(len(item), 13)
        windows = [
            (
                sum(
                    word != item_word
                    for word, item_word in zip(
                        words[start : start + length], item[offset:]
                    )
                ),
                start,
            )
            for start in range(len(words) - length + 1)
            for offset in range(len(item) - length + 1)
        ]
        if matching_windows := [
            window for window in windows if window[0] <= (2 if length == 13 else 0)
        ]:
            starts = [start for _, start in matching_windows]
            matches.append(
                (
                    min(matching_windows)[0],
                    item_id,
                    min(starts),
                    max(starts) + length - 1,
                )
            )
    substitutions, item_id, span_start, span_end = min(matches, default=[None] * 4)
    return (
        doc_id,
        bool(matches),
        len(matches),
        item_id,
        substitutions,
        span_start,
        span_end,
    )


def test_overlaps_match_brute_force(spark, either_way):
    expected = [brute_force_contamination(*row) for row in make_contaminated_rows()]
    assert 20 < sum(not row[1] for row in expected) < 60
    assert collect_sorted_tuples(
        find_contamination(
            make_corpus_df(spark, make_contaminated_rows()), benchmark(spark)
        )
    ) == sort_rows(expected)


def test_drops_contaminated_rows_and_keeps_edge_case_rows(spark, either_way):
    leaked_text = BENCHMARK_ITEMS[0][1]
    contaminated_rows = [
        (None, leaked_text),
        (907, leaked_text),
        (1, leaked_text),
        (1, leaked_text),
        (2, f"{generate_text(0, 200_000)} {leaked_text}"),
    ]
    docs = make_corpus_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    clean_df = drop_contaminated(
        docs,
        benchmark(spark, [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, (None, leaked_text)]),
    )
    assert clean_df.dtypes == docs.dtypes and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    report = collect_sorted_tuples(
        find_contamination(docs, benchmark(spark)), "doc_id", "contaminated"
    )
    assert report == sort_rows(
        (row[0], row in contaminated_rows)
        for row in [*EDGE_CASE_ROWS, *contaminated_rows]
    )


def test_counts_all_benchmark_items_with_shared_text(spark, either_way):
    repeated = generate_text("repeated", 20)
    passage = generate_text("passage", 60)
    suffix = generate_text("ending", 30)
    items = [
        (1, repeated),
        (2, repeated),
        (2, repeated),
        (None, repeated),
        (3, passage),
        (4, f"{passage} {suffix}"),
    ]
    middle = " ".join(passage.split()[20:40])
    docs = make_corpus_df(
        spark,
        [
            (1, repeated),
            (2, middle),
            (3, suffix),
            (4, f"{passage} {suffix} {repeated}"),
        ],
    )
    assert collect_sorted_tuples(find_contamination(docs, benchmark(spark, items))) == [
        (1, True, 3, 1, 0, 0, 19),
        (2, True, 2, 3, 0, 0, 19),
        (3, True, 1, 4, 0, 0, 29),
        (4, True, 5, 1, 0, 90, 109),
    ]


def test_window_does_not_cross_document_boundaries(spark):
    words = BENCHMARK_ITEMS[0][1].split()
    docs = spark.createDataFrame(
        [(1, " ".join(words[:11])), (2, " ".join(words[11:]))],
        "doc_id int, text string",
    )
    assert (
        find_contamination(docs.coalesce(1), benchmark(spark))
        .where("contaminated")
        .count()
        == 0
    )


def test_rejects_masks_that_would_miss_matches():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(substitutions=3)


def test_empty_tables(spark):
    assert find_contamination(make_corpus_df(spark, []), benchmark(spark)).count() == 0
    assert drop_contaminated(
        make_corpus_df(spark, make_contaminated_rows()), benchmark(spark, [])
    ).count() == len(make_contaminated_rows())
