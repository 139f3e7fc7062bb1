"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Both sides are split into windows of canonical tokens (see `templates`) and joined on the window hash. Matches with the
same offset between item and document form an alignment, which maps each slot in the item to a value in the document.
A re-parameterised question substitutes consistently: Alice always maps to Carol, and Bob does not also map to Carol.
Text that only shares the item's structure fails this check, so only its literal matches count.

A document's *excerpt* is the set of windows it shares with the benchmark. Each distinct excerpt is scored once, so the
job scales even if a preamble shared by thousands of items appears in a third of the corpus.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.llm.bloom import BloomFilter
from quadflow.llm.rows import (
    ROW_KEY,
    left_join_by_row_key,
    row_key,
    filter_candidates,
    unwrap_rows,
)
from quadflow.llm.tasks import SLICE_BYTES, map_texts
from quadflow.llm.templates import WINDOWS_SCHEMA, Slot, Templater
from quadflow.operators.skew import skew_join, skew_join_many
from quadflow.sources.scratch import materialize, materialize_measured, release

_SLICE_BYTES = SLICE_BYTES // 2


@dataclass(frozen=True)
class ContaminationResult:
    """Two materialized tables: the contaminated `documents` (`row_key`, `excerpt`) and the `items` in each excerpt."""

    documents: DataFrame
    items: DataFrame

    def pairs(self) -> DataFrame:
        """Return one row per matching (document, benchmark item) pair.

        The columns are `doc_id`, `item_id`, `matched_tokens` (item tokens in matching windows), `coverage` (fraction
        of the item matched), `reparameterised` (whether some tokens match only after slot substitution) and `row_key`.
        """
        joined = skew_join_many(self.documents, self.items, "excerpt")
        return joined.select(
            f"{ROW_KEY}.doc_id",
            "item_id",
            "matched_tokens",
            "coverage",
            "reparameterised",
            ROW_KEY,
        )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
    min_item_tokens: int = 5,
) -> ContaminationResult:
    """Find the items from `benchmark` (`item_id`, `text`) that each document contains.

    An item is reported if at least `min_tokens`, or a `min_coverage` fraction, of its tokens match. Substituted slots
    count if at least `min_consistency` of an alignment's slots follow a single mapping. An item shorter than `window`
    forms one window. Items shorter than `min_item_tokens` are too short to indicate contamination and never match.

    Null and empty texts on either side never match. Duplicate rows count once, and null ids are treated like any other
    id. Other columns are ignored. The result is empty if either input is empty.
    """
    if not 0 < min_item_tokens <= window:
        raise ValueError("min_item_tokens must lie between 1 and the window")
    allowed_widths = range(min_item_tokens, window + 1)
    item_windows = map_texts(
        lambda: partial(Templater().item_windows, allowed_widths),
        WINDOWS_SCHEMA,
        "text",
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", item_windows.alias("windows"))
    )
    items, metrics = materialize_measured(
        items.select("item_id", F.inline("windows")),
        total=F.count("*"),
        widths=F.collect_set(F.size("values")),
    )

    widths = metrics.widths or [window]
    bloom = documents.sparkSession.sparkContext.broadcast(
        BloomFilter.of(items, "hash", metrics.total)
    )
    document_windows = map_texts(
        lambda: partial(Templater().matching_windows, widths, bloom.value),
        WINDOWS_SCHEMA,
        "text",
        slice_bytes=_SLICE_BYTES,
    )
    probes = documents.select(row_key(), document_windows.alias("windows")).select(
        ROW_KEY, F.inline("windows")
    )
    probes = materialize(
        probes.selectExpr(ROW_KEY, "hash", "position AS found_at", "values AS found")
    )

    excerpts = materialize(
        _build_excerpts(
            skew_join(probes, items.select("hash").distinct(), "hash", how="left_semi")
        )
    )
    windows = materialize(
        excerpts.select("excerpt", "windows")
        .distinct()
        .select("excerpt", F.inline("windows"))
    )
    scored = _score_alignments(
        _build_alignments(skew_join_many(windows, items, "hash")), min_consistency
    )
    matched_items = materialize(
        scored.filter(
            (F.col("matched_tokens") >= min_tokens)
            | (F.col("coverage") >= min_coverage)
        )
    )
    contaminated = skew_join(
        excerpts.drop("windows"),
        matched_items.select("excerpt").distinct(),
        "excerpt",
        how="left_semi",
    )
    result = ContaminationResult(materialize(contaminated), matched_items)
    release(items, probes, excerpts, windows)
    return result


def flag_contaminated(documents: DataFrame, result: ContaminationResult) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `item_id`, `coverage` and `reparameterised` of the best match.

    The best match has the highest coverage, with ties broken by the lowest `item_id`. Input columns are preserved
    unless an output column has the same name.
    """
    best_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("lack"), "item_id", "coverage", "reparameterised"
        )
    )
    by_excerpt = result.items.groupBy("excerpt").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    by_document = materialize(
        skew_join(result.documents, by_excerpt, "excerpt").drop("excerpt")
    )
    return unwrap_rows(
        left_join_by_row_key(documents, by_document),
        contaminated=F.col("best").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("best.item_id"),
        coverage=F.coalesce("best.coverage", F.lit(0.0)),
        reparameterised=F.coalesce("best.reparameterised", F.lit(False)),
    )


def drop_contaminated(documents: DataFrame, result: ContaminationResult) -> DataFrame:
    """Remove contaminated documents, preserving all columns."""
    return filter_candidates(
        documents,
        result.documents,
        lambda candidates: candidates.join(result.documents, ROW_KEY, "left_anti"),
    )


def _build_excerpts(hits: DataFrame) -> DataFrame:
    """Collect each document's matching `windows`, positioned relative to the first, with a 128-bit hash as `excerpt`."""
    sorted_hits = F.sort_array(F.collect_set(F.struct("found_at", "hash", "found")))
    by_document = hits.groupBy(ROW_KEY).agg(
        sorted_hits.alias("windows"), F.min("found_at").alias("first")
    )
    relative_windows = F.transform(
        "windows",
        lambda hit: hit.withField("found_at", hit["found_at"] - F.col("first")),
    )
    digest = F.struct(
        F.xxhash64("windows").alias("low"),
        F.xxhash64(F.lit(1), "windows").alias("high"),
    )
    return by_document.select(ROW_KEY, relative_windows.alias("windows")).withColumn(
        "excerpt", digest
    )


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Collect `aligned` and `literal` item positions and slot values (`fillings`) per excerpt, item and offset.

    Each group contains at most two windows per token of a single item.
    """
    positions = F.sequence("position", F.col("position") + F.size("values") - 1)
    tokens = F.arrays_zip(positions.alias("at"), "slots", "values", "found")
    by_offset = matches.groupBy(
        "excerpt", "item_id", "text_tokens", F.col("found_at") - F.col("position")
    )
    return by_offset.agg(
        _collect_array_union(positions).alias("aligned"),
        _collect_array_union(
            F.when(F.col("values") == F.col("found"), positions)
        ).alias("literal"),
        _collect_array_union(
            F.filter(tokens, lambda token: token["slots"] != Slot.LITERAL.value)
        ).alias("fillings"),
    )


def _score_alignments(alignments: DataFrame, min_consistency: float) -> DataFrame:
    """Compute coverage per (excerpt, item) pair. Inconsistent alignments contribute only their literal matches."""
    matched_positions = F.when(
        _consistency_score(F.col("fillings")) >= min_consistency, F.col("aligned")
    ).otherwise(F.col("literal"))
    pairs = alignments.groupBy("excerpt", "item_id", "text_tokens").agg(
        F.size(_collect_array_union(matched_positions)).alias("matched_tokens"),
        F.size(_collect_array_union(F.col("literal"))).alias("literal_tokens"),
    )
    return pairs.selectExpr(
        "excerpt",
        "item_id",
        "bigint(matched_tokens) AS matched_tokens",
        "matched_tokens / text_tokens AS coverage",
        "matched_tokens > literal_tokens AS reparameterised",
    )


def _consistency_score(substitutions: Column) -> Column:
    """Return 1 minus the conflicts per slot. A conflict is one value mapped to two, or two names mapped to one."""

    def count_distinct(slots: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    slots, lambda slot: F.xxhash64(*[slot[name] for name in fields])
                )
            )
        )

    name_slots = F.filter(substitutions, lambda slot: slot["slots"] == Slot.NAME.value)
    one_to_many = count_distinct(substitutions, "values", "found") - count_distinct(
        substitutions, "values"
    )
    many_to_one = count_distinct(name_slots, "values", "found") - count_distinct(
        name_slots, "found"
    )
    return 1 - (one_to_many + many_to_one) / F.greatest(F.size(substitutions), F.lit(1))


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))
