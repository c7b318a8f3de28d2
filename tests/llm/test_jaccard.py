import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dossier.llm import cells, jaccard
from dossier.llm.jaccard import (
    drop_near_duplicates,
    group_near_copies,
    find_similar_pairs,
)
from dossier.llm.shingles import (
    SimilarityConfig,
    blocking_keys,
    shingle_sets,
    find_similar_pairs_in_tile,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    replace_words,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * (
        len(left) + len(right) - len(left & right)
    )


def brute_force_clusters(rows, similarity):
    sets = [(doc_id, shingles(text, similarity.words)) for doc_id, text in rows]
    cluster_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(sets, 2):
        if None not in (left_id, right_id) and is_similar(
            left, right, similarity.threshold
        ):
            root_id, merged_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                doc_id: root_id if label == merged_id else label
                for doc_id, label in cluster_ids.items()
            }
    return [
        (doc_id, len(shingle_set), cluster_ids[doc_id]) for doc_id, shingle_set in sets
    ]


def make_near_duplicate_rows():
    """Build copies with varying numbers of edits, a chain where only neighbours are similar, and very short texts."""
    rng = random.Random(0)
    texts = [
        "Ab c",
        "aB\n\tC",
        "ab c d",
        "É",
        "é",
        "ab\xa0c",
        "x x x x x x",
        "x x x x x",
    ]
    for length in (12, 22, 35, 66, 70, 130, 400):
        original = generate_text(length, length)
        for copy_index in range(14):
            variant = replace_words(
                original,
                rng.sample(range(length), rng.randrange(2 + length // 40)),
                copy_index,
            )
            texts.append(variant.split(" ", rng.randrange(1 + length // 10))[-1])
    texts += [
        " ".join(generate_text("chain", 300).split()[start : start + 100])
        for start in range(0, 200, 4)
    ]
    return list(zip(rng.sample(range(800), len(texts)), texts))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
    st.randoms(),
)
def test_sets_at_similarity_threshold_share_a_blocking_key(
    overlap, split_ratio, threshold, rng
):
    similarity = SimilarityConfig(1, threshold)
    salt = rng.random()
    max_differences = similarity.most_differences(overlap)
    words = [f"{salt}/{i}" for i in range(overlap + max_differences)]
    num_left_only = round(max_differences * split_ratio)
    sets = shingle_sets(
        pa.array(
            [
                " ".join(words[: overlap + num_left_only]),
                "",
                " ".join(words[num_left_only:]),
            ]
        ),
        1,
    )
    left_keys, empty_text_keys, right_keys = blocking_keys(
        sets, np.arange(64) % 3 == 0, similarity
    ).split()
    assert set(left_keys) & set(right_keys) and not len(empty_text_keys)
    tile = sorted(filter(len, sets.split()), key=len)
    assert [
        pair[2]
        for pair in find_similar_pairs_in_tile(tile, np.zeros(2), similarity, False)
    ] == [overlap / len(words)]


def test_tile_of_near_duplicates_yields_spanning_tree():
    sets = shingle_sets(
        pa.array([f"{generate_text(0, 100)} {i}" for i in range(300)]), 3
    ).split()
    assert (
        len(
            list(
                find_similar_pairs_in_tile(
                    sets, np.zeros(300), SimilarityConfig(3, 0.9), spanning=True
                )
            )
        )
        == 299
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8)]
)
def test_clusters_match_brute_force(spark, similarity):
    rows = [
        *make_near_duplicate_rows(),
        *EDGE_CASE_ROWS,
        (None, generate_text("no id", 50)),
        (908, generate_text("one id", 50)),
        (909, EDGE_CASE_ROWS[-2][1][9:]),
    ]
    assert collect_sorted_tuples(
        group_near_copies(make_corpus_df(spark, rows), similarity)
    ) == sort_rows(brute_force_clusters(rows, similarity))


def test_splitting_cells_into_blocks_preserves_clusters(
    spark, monkeypatch, everything_is_large
):
    monkeypatch.setattr(cells, "BLOCK_WEIGHT", 150)
    rows = [*make_near_duplicate_rows(), *EDGE_CASE_ROWS[:-2]]
    docs = make_corpus_df(spark, rows)
    root_ids = {
        cluster_id
        for _, _, cluster_id in brute_force_clusters(rows, SimilarityConfig())
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[0] in root_ids
    )


def test_large_cluster_with_outliers_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_WEIGHT", 2000)
    rng = random.Random(1)
    original = generate_text("crowd", 100)
    tile_row_counts = []
    variants = [
        replace_words(original, rng.sample(range(5, 95, 5), n % 4), f"w{n}-")
        for n in range(2000)
    ]
    original_compare = jaccard._Join.compare

    def counting_compare(join, tiles, spanning):
        tile_row_counts.append(tiles.count())
        return original_compare(join, tiles, spanning)

    monkeypatch.setattr(jaccard._Join, "compare", counting_compare)
    clusters = group_near_copies(make_corpus_df(spark, list(enumerate(variants))))
    assert collect_sorted_tuples(clusters, "doc_id", "component_id") == sort_rows(
        (n, n if n % 4 == 3 else 0) for n in range(2000)
    )
    assert sum(tile_row_counts) < 10 * len(variants)


def test_similar_pairs_match_brute_force_over_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_WEIGHT", 600)
    canonical_ids, expected = {}, []
    for doc_id, text in sorted(make_near_duplicate_rows()):
        if canonical_ids.setdefault(shingles(text, 5), doc_id) != doc_id:
            expected.append((doc_id, canonical_ids[shingles(text, 5)], 1.0))
    for left, right in combinations(canonical_ids, 2):
        if is_similar(left, right, 0.8):
            expected.append(
                (
                    canonical_ids[right],
                    canonical_ids[left],
                    len(left & right) / len(left | right),
                )
            )
    assert collect_sorted_tuples(
        find_similar_pairs(make_corpus_df(spark, make_near_duplicate_rows()))
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert group_near_copies(make_corpus_df(spark, [])).count() == 0


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_copies(make_corpus_df(spark, []), SimilarityConfig(3, 0))
