"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet, so losing an executor only
recomputes part of one stage. Every stage except the last preserves the input columns, including extra columns with
any name.

The first stage drops null or empty text; later stages keep it when run on their own. Nulls in other columns are
allowed. The near-duplicate stage also removes duplicate rows, breaking ties by lowest `doc_id`. Long texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow.llm import decontamination, jaccard, language, line_dedup, packing
from quadflow.llm.queries import read_corpus_table
from quadflow.llm.rows import unwrap_rows, wrap_rows
from quadflow.sources.scratch import materialize, release

# Keep a document only if one language accounts for at least this estimated fraction of its letters.
MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill null `lang` values with the prediction.

    The model is trained on documents that have a `lang` label. If none is labeled, all documents are dropped.
    """
    predictions = language.identify_languages(
        wrap_rows(docs, "text"), language.fit_language_model(docs)
    )
    return unwrap_rows(
        predictions.filter(F.col("score") >= MIN_LANGUAGE_SHARE),
        lang=F.coalesce("row.lang", "lang_pred"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each in one document. Drop documents with no lines left."""
    # Blank out the wrapped row's text to avoid shuffling it twice.
    wrapped = wrap_rows(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned = line_dedup.drop_repeated_lines(wrapped).filter("n_dropped < n_lines")
    return unwrap_rows(
        cleaned, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    matches = decontamination.find_benchmark_items(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids, each with a checksum and its position in a packed sequence."""
    return packing.pack(packing.tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
