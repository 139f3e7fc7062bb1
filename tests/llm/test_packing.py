"""Tests comparing sequence packing plans with naive packing, and packed output with the tokenizer's."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadflow.llm import packing, queries
from quadflow.llm.ranking import histogram, rank_within
from tests.builders import frame, rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    documents,
    make_edge_case_rows,
    run_reference_query,
    with_conflicting_columns,
)


def get_sequence_lengths(chunks: list, capacity: int) -> dict[int, int]:
    lengths: dict[int, int] = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_naive_packing(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    lengths = [
        rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randrange(400))
    ]
    sequences: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = sequences and sequences[0] + length <= capacity
        sequences = sorted(
            [sequences[0] + length, *sequences[1:]] if fits else [length, *sequences]
        )

    patterns = packing.shortest_pack_first(Counter(lengths), capacity)
    assert (
        sorted(
            sum(pattern.lengths) for pattern in patterns for _ in range(pattern.repeats)
        )
        == sequences
    )
    assert sorted(
        length for pattern in patterns for length in pattern.lengths * pattern.repeats
    ) == sorted(lengths)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    counts = {length: 10**9 + length**3 for length in range(1, 1025)}
    assert len(packing.shortest_pack_first(counts, 1024)) <= 3 * 1024


def test_each_sample_token_belongs_to_exactly_one_chunk(spark, sample, tokenizer):
    chunks = queries.packed_pieces(spark, sample).collect()
    expected = []
    for doc_id, text in run_reference_query(
        sample, "SELECT doc_id, text FROM documents"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        doc_chunks = [
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        ]
        expected += [
            (doc_id, start, len(chunk_ids), zlib.crc32(chunk_ids), len(ids))
            for start, chunk_ids in doc_chunks
        ]
    assert sorted(chunk[:5] for chunk in chunks) == expected
    sequence_lengths = get_sequence_lengths(chunks, 1024)
    assert sum(sequence_lengths.values()) > 0.97 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(large, tokenizer):
    chunks_df = packing.tokenize_and_chunk(
        with_conflicting_columns(documents(large, make_edge_case_rows())),
        capacity=64,
        end_id=50256,
    )
    packed_df = packing.pack(
        with_conflicting_columns(chunks_df, "Offset", "first_sequence"), capacity=64
    )
    assert_preserves_conflicting_columns(packed_df)
    get_sequence_lengths(packed_rows := packed_df.collect(), 64)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df, 64, 7).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64} and sequences[
        max(sequences)
    ][-1] == 7
    actual = Counter(
        (row.doc_id, row.start, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_rows
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 50256])
        for doc_id, text in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS start", "1 + id % 3 AS length"
    )
    assert rows(packing.pack(chunks_df, 8)) == rows(
        packing.pack(chunks_df.repartition(7), 8)
    )


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack(packing.tokenize_and_chunk(documents(spark, []))).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.pack(
            frame(spark, "doc_id long, start long, length long", [(1, 0, length)]), 8
        )


def test_ranking_distributes_skewed_group_across_partitions(large):
    large.conf.set("spark.sql.shuffle.partitions", "16")
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = large.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id % 100) AS length")
    ranked_df = rank_within(df, "length", ["id"], sizes := histogram(df, "length"))
    actual = ranked_df.select("length", "rank", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (key, rank) for key in sorted(sizes) for rank in range(sizes[key])
    ]
    assert max(Counter(row[2] for row in actual).values()) < 30_000 / 8
