"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quadflow.llm import parity, queries
from quadflow.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from quadflow.llm.parity import Similarity
from tests.builders import rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    run_reference_query,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text: str, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingles(text, width) for text in texts), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def brute_force_components(texts: list[str]) -> list[tuple]:
    labels = list(range(len(texts)))
    for pair in find_similar_pairs(texts, 5, Fraction(4, 5)):
        min_label, max_label = sorted(labels[index] for index in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (index, len(shingles(text, 5)), labels[index])
        for index, text in enumerate(texts)
    ]


def generate_near_duplicates(seed: int, count: int, members: int) -> list[str]:
    """Generate texts and variants with words replaced, removed or appended, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        variants = [
            generate_text(rng, rng.choice([3, 6, 9, 18, 34, 66, 130, 250])).split()
        ]
        for _ in range(members):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, len(words) // 40)):
                words[rng.randrange(len(words))] = generate_text(rng, 1)
            edit_limit = len(words) // 6 + 1
            variants.append(
                words[rng.randrange(edit_limit) :]
                + generate_text(rng, rng.randint(0, edit_limit)).split()
            )
        texts += [" ".join(words) for words in variants]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, "4/5"), (1, "4/5"), (3, "1/2"), (2, "9/10"), (5, "1")]
)
def test_similar_texts_always_share_a_blocking_key(width, threshold):
    for seed in range(30):
        texts = generate_near_duplicates(seed, count=1, members=40)
        keys = [
            set(row["keys"])
            for row in Similarity(width, Fraction(threshold))
            .sketch(pa.array(texts))
            .to_pylist()
        ]
        assert all(
            keys[i] & keys[j]
            for i, j in find_similar_pairs(texts, width, Fraction(threshold))
        )


def test_unrelated_texts_share_no_blocking_key():
    rng = random.Random(2)
    texts = pa.array([generate_text(rng, rng.randint(20, 600)) for _ in range(1000)])
    keys = Similarity(5, Fraction(4, 5)).sketch(texts).field("keys").flatten()
    assert len(keys.unique()) == len(keys)


@pytest.mark.parametrize("shingled_bytes", [1, 3000, 2**20])
def test_tile_merge_is_independent_of_slice_size(monkeypatch, shingled_bytes):
    monkeypatch.setattr(parity, "_SHINGLED_BYTES", shingled_bytes)
    texts = generate_near_duplicates(6, count=8, members=30)
    merged_labels = Similarity(5, Fraction(4, 5)).merge_linked(
        pa.array(texts), np.arange(len(texts)), len(texts)
    )
    assert merged_labels.tolist() == [
        label for *_, label in brute_force_components(texts)
    ]


def test_sample_clusters_match_reference_sql(spark, sample):
    assert rows(queries.near_copy_classes(spark, sample)) == run_reference_query(
        sample, queries.NEAR_DUPLICATE_CLUSTERS_SQL
    )


@pytest.mark.parametrize("tile_shingles", [2**20, 12_000])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_shingles):
    rng = random.Random(5)
    footer = generate_text(rng, 24)
    texts = generate_near_duplicates(4, count=10, members=40) + [
        f"{generate_text(rng, rng.randint(2, 9))} {footer}" for _ in range(100)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), tile_shingles=tile_shingles
    )
    assert rows(clusters_df, *COLUMNS) == brute_force_components(texts)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(large):
    texts = [
        "a b c d e f g h",
        "A b\tc d e f g h\ni",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += ["É x", "é x", "é\xa0x", "é  X"]
    clusters_df = cluster_near_duplicates(documents(large, list(enumerate(texts * 4))))
    assert rows(clusters_df, *COLUMNS) == brute_force_components(texts * 4)
    assert [row[1] for row in rows(clusters_df, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        5,
    ] * 4


def test_edge_case_rows_are_deduplicated_by_their_own_text(spark):
    duplicates = [
        (910, dict(make_edge_case_rows())[905] + " more"),
        (911, "a row without an id"),
        (912, ""),
    ]
    duplicates += [(5, "one text of this id")]
    input_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + duplicates), "component_id"
    )
    cluster_assignments = rows(
        cluster_near_duplicates(input_df).filter("NOT doc_id <=> component_id"),
        "doc_id",
        "component_id",
    )
    assert cluster_assignments == [(None, 911), (908, 5), (910, 905)]

    deduplicated_df = drop_near_duplicates(input_df)
    assert_preserves_conflicting_columns(deduplicated_df)
    assert [row[0] for row in rows(deduplicated_df, "doc_id")] == [
        None,
        5,
        901,
        902,
        903,
        904,
        905,
        906,
        907,
        908,
        911,
        912,
    ]


@pytest.mark.parametrize("values", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, values):
    assert rows(cluster_near_duplicates(documents(spark, values)), *COLUMNS) == [
        (doc_id, 0, doc_id) for doc_id, _ in values
    ]
