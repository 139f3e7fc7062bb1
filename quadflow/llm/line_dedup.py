"""Removing lines that many documents share, such as footers and licence notices. Only built-in functions are used."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadflow.llm.rows import ROW_KEY, left_join_by_row_key, row_key, unwrap_rows
from quadflow.operators.skew import skew_join
from quadflow.sources.scratch import materialize, release


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    keep_last: bool = True,
) -> DataFrame:
    """Remove from `text` each line that occurs in at least `min_documents` documents; add `n_lines` and `n_dropped`.

    Lines end at LF. They are compared without the ASCII white space at their ends and with A-Z in lower case, and are
    left alone if fewer than `min_length` code points remain. With `keep_last`, the greatest `doc_id` that holds a
    repeated line keeps it. Only hashes and positions of lines are shuffled to decide. A text that loses a line moves
    once, and a Bloom filter keeps the others out of that shuffle.

    A null or empty text is one empty line and stays as it is. Rows with one `doc_id` count as one document, and each
    is returned. A row without `doc_id` is not counted and not changed. Other columns are kept, unless a result has
    their name. No rows give no rows.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    numbered = documents.filter("doc_id IS NOT NULL").select(
        row_key(), lines.alias("lines")
    )
    numbered = numbered.select(ROW_KEY, F.posexplode("lines").alias("position", "line"))
    stripped = F.btrim("line", F.lit(string.whitespace))
    long_lines = numbered.filter(F.length(stripped) >= min_length)
    occurrences = materialize(
        long_lines.select(ROW_KEY, "position", _hash_line(stripped).alias("digest"))
    )

    holders = occurrences.select("digest", f"{ROW_KEY}.doc_id").distinct()
    counted = holders.groupBy("digest").agg(
        F.count("*").alias("holders"), F.max("doc_id").alias("keeper")
    )
    repeated = materialize(
        counted.filter(F.col("holders") >= min_documents).drop("holders")
    )
    dropped = skew_join(occurrences, repeated, "digest")
    if keep_last:
        dropped = dropped.filter(f"{ROW_KEY}.doc_id <> keeper")
    cuts = materialize(
        dropped.groupBy(ROW_KEY).agg(F.collect_set("position").alias("positions"))
    )
    release(occurrences, repeated)

    text = F.col("row.text")
    positions = F.col("positions")
    joined = left_join_by_row_key(documents, cuts).withColumn(
        "lines", F.split(F.coalesce(text, F.lit("")), "\n")
    )
    kept = F.sort_array(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), positions)
    )
    rebuilt = F.array_join(
        F.transform(kept, lambda position: F.col("lines")[position]), "\n"
    )
    return unwrap_rows(
        joined,
        text=F.when(positions.isNull(), text).otherwise(rebuilt),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size(positions), F.lit(0)).cast("long"),
    )


def _hash_line(line: Column) -> Column:
    """128 bits, so that no two of a trillion lines collide. `lower` is fast but would also change other letters."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(
        F.md5(
            F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
                translated
            )
        )
    )
