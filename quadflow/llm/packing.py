"""Pack tokenised documents into training sequences to reduce padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The plan has a few patterns per possible length, regardless of the number of documents.
"""

import heapq
from collections.abc import Mapping
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.llm import ragged
from quadflow.llm.ranking import assign_to_runs, histogram
from quadflow.llm.rows import unwrap_rows, wrap_rows
from quadflow.llm.tasks import map_texts
from quadflow.llm.tokenization import Encoder, broadcast_tokenizer
from quadflow.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "array<struct<start:long, length:long, doc_tokens:long, ids:binary>>"


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences: ordered chunk `lengths` that sum to `filled` tokens."""

    filled: int
    lengths: tuple[int, ...]
    repeats: int


def tokenize_and_chunk(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append `end_id` and split the ids into chunks of `capacity` tokens plus any remainder.

    Each chunk has `doc_id`, `start` (token offset), `length`, `doc_tokens` and `ids` (bytes of `ID_TYPE`). Null or
    empty text produces only `end_id`. Every row is chunked, including duplicates and rows with a null `doc_id`. Other
    columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    chunks = map_texts(
        lambda: partial(_chunk_batch, Encoder(tokenizer_bc.value), capacity, end_id),
        _PIECES_SCHEMA,
        "text",
    )
    return documents.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. Both are 0-based and contiguous.

    Requires `doc_id`, `start` and a `length` from 1 to `capacity`. Other columns are preserved, but an existing
    `sequence_id` or `offset` is overwritten. Chunks of equal length are ordered by a hash of `doc_id` and `start`, so
    the result is independent of partitioning. Duplicates are packed separately, and empty input produces empty output.
    """
    materialized_df = materialize(wrap_rows(chunks_df, "length", "doc_id", "start"))
    length_counts = histogram(materialized_df, "length")
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    runs, first_sequence = [], 0
    for pattern in shortest_pack_first(length_counts, capacity):
        slots = zip(pattern.lengths, accumulate(pattern.lengths, initial=0))
        runs += [
            (length, pattern.repeats, first_sequence, offset)
            for length, offset in slots
        ]
        first_sequence += pattern.repeats
    assigned_df = assign_to_runs(
        materialized_df,
        "length",
        ["doc_id", "start"],
        runs,
        ["first_sequence", "offset"],
    )
    return unwrap_rows(
        assigned_df,
        sequence_id=F.col("first_sequence") + F.col("rank"),
        offset=F.col("offset"),
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `ids`, plus chunk `doc_ids` and `lengths` for the attention mask."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            ids, capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest sequence, starting a new sequence when a chunk does not fit.

    Sequences that share a pattern are extended in one step. Each length adds at most three patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_extended = min(remaining, shortest.repeats)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.filled + length, (*shortest.lengths, length), num_extended
                ),
            )
            if num_extended < shortest.repeats:
                heapq.heappush(
                    patterns, shortest._replace(repeats=shortest.repeats - num_extended)
                )
            remaining -= num_extended
        while remaining:
            depth = min(remaining, capacity // length)
            repeats, remaining = divmod(remaining, depth)
            heapq.heappush(
                patterns, PackingPattern(depth * length, (length,) * depth, repeats)
            )
    return sorted(patterns, reverse=True)


def _chunk_batch(
    encoder: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.ids(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    starts = ragged.ranges(0, chunk_counts) * capacity
    doc_tokens = np.repeat(token_counts, chunk_counts)
    lengths = np.minimum(doc_tokens - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(ragged.lengths_to_offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    encoded = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    chunks = ragged.to_struct_array(
        start=starts, length=lengths, doc_tokens=doc_tokens, ids=encoded
    )
    return ragged.to_list_array(chunks, ragged.lengths_to_offsets(chunk_counts))
