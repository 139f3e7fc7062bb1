"""Compact reports that run the operators on a corpus directory with production settings.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, quality),
`benchmark.parquet` (item_id, text) and `embeddings.parquet` (vec_id, embedding).
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.llm import (
    decontamination,
    jaccard,
    language,
    line_dedup,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    token_counts,
)
from quadflow.llm.fitting import is_held_out
from quadflow.llm.pii_formats import KINDS

SHARDS = 16
QUERY_ID_MODULUS = 50

# DuckDB SQL reference implementations of two of the reports, used for comparison in tests.
DEDUPLICATED_LINES_SQL = (
    resources.files(__package__).joinpath("deduplicated_lines.sql").read_text("utf-8")
)
NEAR_DUPLICATE_CLUSTERS_SQL = (
    resources.files(__package__).joinpath("near_copy_classes.sql").read_text("utf-8")
)


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(read_corpus_table(spark, corpus_dir))
    return packing.pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the lines that deduplication drops from each document, and hash the remaining text."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_corpus_table(spark, corpus_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(_text(), 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    documents = read_corpus_table(spark, corpus_dir)
    labels = read_corpus_table(spark, corpus_dir, "labels")
    scored = quality.score_quality(
        documents, quality.fit_quality_model(documents, labels.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_copy_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = jaccard.cluster_near_duplicates(read_corpus_table(spark, corpus_dir))
    return clusters.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by `QUERY_ID_MODULUS`."""
    vectors = read_corpus_table(spark, corpus_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), query_vectors)


def section_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence, body and last line.

    A token that crosses a section boundary is assigned to the section that contains most of it.
    """
    length = F.length(_text())
    sentence_end = F.regexp_instr(_text(), F.lit(r"[.!?]\s"))
    lead_end = F.when(sentence_end > 0, sentence_end + 1).otherwise(length)
    last_line_length = F.when(
        _text().contains("\n"), F.length(F.substring_index(_text(), "\n", -1))
    ).otherwise(0)
    section_ends = {
        "lead": lead_end,
        "body": F.greatest(lead_end, length - last_line_length),
        "closing": length,
    }
    documents = read_corpus_table(spark, corpus_dir).select(
        "doc_id", "text", *[section_ends[name].alias(name) for name in section_ends]
    )
    sections = token_counts.consecutive_sections(
        **{name: F.col(name) for name in section_ends}
    )

    tokens_by_section = F.map_from_arrays("sections.name", "sections.tokens")
    count_cols = [
        tokens_by_section[name].cast("long").alias(f"{name}_tokens")
        for name in section_ends
    ]
    return token_counts.count_tokens(documents, sections).select(
        "doc_id", "n_tokens", *count_cols, "n_crossing"
    )


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of the strict pattern matches, plus all spans as a string."""
    documents = read_corpus_table(spark, corpus_dir)
    detections = pii.detect_pii(documents, pii.fit_tagger(documents))
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(format_spans(strict_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_strict_spans, KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or re-parameterised, and report the best-covered item."""
    documents = read_corpus_table(spark, corpus_dir).select("doc_id", "text")
    matches = decontamination.find_benchmark_items(
        documents, read_corpus_table(spark, corpus_dir, "benchmark")
    )
    return decontamination.flag_contaminated(documents, matches).drop("text")


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts in the same shard."""
    documents = read_corpus_table(spark, corpus_dir).select(
        "doc_id",
        (F.octet_length(_text()).cast("long") + 1).alias("size"),
        F.crc32(_text()).alias("text_crc32"),
        F.unhex(F.sha2(_text(), 256)).alias("digest"),
    )
    assigned = sharding.assign_shards(
        documents, F.col("size"), F.col("digest"), shards=SHARDS
    )
    # Size-balanced sharding has no rule for reassigning documents when shards are added, so `grown_shard` is null.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    documents = read_corpus_table(spark, corpus_dir)
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _text() -> Column:
    return F.coalesce("text", F.lit(""))
