"""Token counts per document section or field.

Encoding sections separately changes the tokens at their boundaries, so the counts would not sum to the model's input
length. Instead, the full text is encoded once and the token spans are range-joined with the section intervals.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.llm import ragged
from quadflow.llm.rows import unwrap_rows, wrap_rows
from quadflow.llm.tasks import SLICE_BYTES, map_texts
from quadflow.llm.tokenization import Encoder, broadcast_tokenizer

ATTRIBUTION_RULES = ("majority", "first", "last", "split")

_COUNTS_SCHEMA = (
    "struct<total:long, crossing:long, outside:long, by_section:array<double>>"
)


def count_tokens(
    documents: DataFrame,
    sections: Column | str,
    rule: str = "majority",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Add `n_tokens`, `n_crossing`, `n_outside` and `sections` (the input sections, each with a `tokens` count).

    A section has a `name`, a `start` and an exclusive `end`, in code points of `text`. A crossing token spans a section
    boundary. `rule` assigns it to the section with the largest overlap (`majority`; ties go to the earlier one), to the
    `first` or `last` overlapping section, or prorates it by character overlap (`split`). Tokens that overlap no section
    count as outside, so the section counts plus `n_outside` always sum to `n_tokens`.

    Sections are sorted by start and clipped to the text, and overlapping characters belong to the earlier section.
    Sections with a null bound are dropped. Null text is treated as empty. Rows are processed independently, so null or
    duplicate ids have no effect and empty input gives empty output. Other columns are preserved unless an output column
    has the same name.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    tokenizer_json = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    valid_sections = F.filter(
        sections, lambda s: s["start"].isNotNull() & s["end"].isNotNull()
    )
    ordered = F.sort_array(
        F.transform(
            valid_sections, lambda s: _make_section(s["name"], s["start"], s["end"])
        )
    )
    wrapped = wrap_rows(
        documents, "text", F.coalesce(ordered, F.array()).alias("parts")
    )

    def init_task() -> Callable[..., pa.Array]:
        return partial(_attribute_tokens, Encoder(tokenizer_json.value), rule)

    bounds = F.col("parts.start"), F.col("parts.end")
    counts = map_texts(
        init_task, _COUNTS_SCHEMA, "text", *bounds, slice_bytes=SLICE_BYTES // 2
    )
    return unwrap_rows(
        wrapped.withColumn("counts", counts),
        n_tokens=F.col("counts.total"),
        n_crossing=F.col("counts.crossing"),
        n_outside=F.col("counts.outside"),
        sections=F.zip_with(
            "parts",
            "counts.by_section",
            lambda s, tokens: s.withField("tokens", tokens),
        ),
    )


def consecutive_sections(**ends: Column) -> Column:
    """Build contiguous named sections from their end positions, starting at 0."""
    starts = [F.lit(0), *ends.values()]
    return F.array(
        *[
            _make_section(F.lit(name), start, end)
            for (name, end), start in zip(ends.items(), starts)
        ]
    )


def concat_fields(df: DataFrame, *fields: str, separator: str = "\n\n") -> DataFrame:
    """Concatenate the fields into `text` and record their spans in `sections`. Nulls are treated as empty strings."""
    values = [F.coalesce(field, F.lit("")) for field in fields]
    sections = []
    start = F.lit(0)
    for field, value in zip(fields, values):
        sections.append(_make_section(F.lit(field), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return df.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(*sections)}
    )


def _make_section(name: Column, start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
        name.alias("name"),
    )


def _attribute_tokens(
    encoder: Encoder, rule: str, texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    token_starts, token_ends, token_offsets = encoder.spans(texts)
    starts, ends, offsets = _disjoint_intervals(texts, starts, ends)

    # Both sides are sorted, so a section's overlapping tokens form one range and its fully contained tokens a subrange.
    first = np.searchsorted(token_ends, starts, "right")
    last = np.where(starts < ends, np.searchsorted(token_starts, ends), first)
    first_inside = np.searchsorted(token_starts, starts).clip(first, last)
    last_inside = np.searchsorted(token_ends, ends, "right").clip(first_inside, last)

    boundary_counts = np.stack([first_inside - first, last - last_inside], axis=1)
    tokens = ragged.ranges(
        np.stack([first, last_inside], axis=1).ravel(), boundary_counts.ravel()
    )
    sections = np.repeat(np.arange(len(starts)), boundary_counts.sum(axis=1))
    overlaps = np.minimum(token_ends[tokens], ends[sections]) - np.maximum(
        token_starts[tokens], starts[sections]
    )
    crossing_tokens, sections_per_token = np.unique(tokens, return_counts=True)
    shares = _compute_section_shares(
        rule, overlaps, ragged.lengths_to_offsets(sections_per_token)
    )

    counts = last_inside - first_inside + np.bincount(sections, shares, len(starts))
    totals = np.diff(token_offsets)
    return ragged.to_struct_array(
        total=totals,
        crossing=np.diff(np.searchsorted(crossing_tokens, token_offsets)),
        outside=totals - ragged.segment_sums(counts, offsets).round().astype(np.int64),
        by_section=ragged.to_list_array(counts.astype(np.float64), offsets),
    )


def _disjoint_intervals(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return non-overlapping section starts and ends within the concatenated texts, and the per-text offsets."""
    text_offsets = ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    starts, offsets = ragged.flatten(starts)
    text_indices = ragged.parent_indices(offsets)
    shifts = text_offsets[text_indices]
    lengths = np.diff(text_offsets)[text_indices]
    starts, ends = (
        shifts + bounds.to_numpy().clip(0, lengths)
        for bounds in (starts, ends.flatten())
    )
    ends = np.maximum.accumulate(np.maximum(starts, ends))
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return starts, ends, offsets


def _compute_section_shares(
    rule: str, overlaps: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each section's share of each crossing token. `overlaps` must be grouped by token, in section order."""
    token_indices = ragged.parent_indices(offsets)
    if rule == "split":
        return overlaps / ragged.segment_sums(overlaps, offsets)[token_indices]
    starts = offsets[:-1]
    indices_by_rule = {
        "first": starts,
        "last": offsets[1:] - 1,
        "majority": np.lexsort((-overlaps, token_indices))[starts],
    }
    return np.bincount(indices_by_rule[rule], minlength=len(overlaps))
