"""The application's persistent state: the log, cache, quarantine, topics and streaming checkpoints."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadflow import schemas
from quadflow.operators.lookup import Lookup
from quadflow.operators.skew import skew_join
from quadflow.sources import files
from quadflow.sources.commits import CommitFolder
from quadflow.sources.ledger import Ledger
from quadflow.sources.scratch import new_output_folder
from quadflow.sources.tables import KeyedTable, Table
from quadflow.sources.topics import Topics, build_folder_topics

# `log_commit` is the latest log commit reflected in the resource's cache entry.
_CACHE_METADATA_FIELDS = "logged_since timestamp_ntz, snapshot_quads bigint, generation string, log_commit bigint"


class Cache:
    """Stores each resource's snapshot (one row per quad) and summary.

    Every snapshot write creates a new generation, and a resource's summary points to its current generation.
    Summaries are committed last, so an interrupted write leaves every resource in its previous state.
    """

    def __init__(self, spark: SparkSession, folder: str, fold_after: int = 8):
        summary_ddl = f"{schemas.SUMMARY_SCHEMA}, {_CACHE_METADATA_FIELDS}"
        quad_ddl = f"{schemas.RESOURCE_QUAD_FIELDS}, generation string"
        self.summaries = KeyedTable(
            spark,
            f"{folder}/cached_summaries",
            summary_ddl,
            ["resource_key"],
            fold_after,
        )
        self.generations = Table(
            spark,
            f"{folder}/cached_quads",
            quad_ddl,
            fold_after=fold_after,
            condense=self._valid,
        )

    def put(
        self,
        snapshots: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        batch_label: str,
    ) -> None:
        """Upsert resources into the cache. Each batch is applied only once.

        `summarize` receives the stored snapshots and returns a summary for each resource to upsert. A summary with
        `generation` already set keeps pointing to that snapshot.
        """
        if self.summaries.has(batch_label):
            return
        generation = f"{batch_label}-{uuid4().hex[:12]}"
        self.generations.add(
            snapshots.withColumn("generation", F.lit(generation)), generation
        )
        summaries = summarize(self.generations.read_batch(generation))
        existing_cols = ["generation"] if "generation" in summaries.columns else []
        self.summaries.add(
            summaries.withColumn(
                "generation", F.coalesce(*existing_cols, F.lit(generation))
            ),
            batch_label,
        )

    def remove(self, resources: DataFrame) -> None:
        """Delete all generations of the given resources by rewriting the cache."""
        if self.summaries.latest():
            self.summaries.replace(
                self.summaries.read().join(resources, "resource_key", "left_anti")
            )
            version = F.concat_ws(
                " ", F.length("generation"), "generation", "resource_key"
            ).alias("version")
            current_versions = Lookup.of(
                self.summaries.read().dropna(subset="resource_key").select(version),
                "version",
            )
            self.generations.replace(
                current_versions.restrict(self.generations.read().select("*", version))
            )

    def snapshots(self) -> DataFrame:
        """Return the currently cached quads with their `generation`, which is prefixed with the batch label."""
        return _filter_current_generation(
            self.generations.read(), self.summaries.read()
        )

    def _valid(self, quads: DataFrame) -> DataFrame:
        return _filter_current_generation(
            quads,
            self.summaries.read(
                Lookup.of(quads.select("resource_key").distinct(), "resource_key")
            ),
        )


class Store:
    """The application's tables under `folder`, which defaults to a new path in the cluster's shared directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        topics: Topics | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_output_folder(spark)
        self.topics = topics or build_folder_topics(spark, f"{self.folder}/topics")
        self.log = Table(
            spark,
            f"{self.folder}/log",
            schemas.LOGGED_ENTRY_SCHEMA,
            bucket_by=["resource_key"],
        )
        dedup_keys = ["seq", "origin", "resource_key", "stage"]
        self.quarantine = Table(
            spark, f"{self.folder}/quarantine", schemas.REJECT_SCHEMA, dedup_keys
        )
        self.cache = Cache(spark, self.folder)

    def table(self, name: str, schema: str) -> Table:
        """Return the named table in this store."""
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(self, name: str, schema: str, *key_cols: str) -> KeyedTable:
        """Return the named table in this store, with upserts keyed on `key_cols`."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_cols)

    def ledger(self, name: str, *identity_cols: str) -> Ledger:
        """Return the named job's ledger of processed rows, which is unaffected by log rewrites."""
        return Ledger(self.spark, f"{self.folder}/ledger_{name}", name, identity_cols)

    def export(self, name: str) -> CommitFolder:
        """Return a directory in this store for files read by external consumers."""
        return CommitFolder(self.spark, f"{self.folder}/{name}")

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the named table with the rows and read it back."""
        return self.table(
            name, ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes)
        ).replace(rows)

    def load(self, name: str) -> DataFrame:
        """Read the table last saved under this name."""
        return self.spark.read.parquet(*self.export(name).live_folders())

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named streaming query."""
        return f"{self.folder}/checkpoints/{name}"

    def superseded_folders(self) -> list[str]:
        """List the directories, across all tables, that new readers no longer need. The store never deletes them."""
        names = files.child_names(self.spark, self.folder)
        return [
            folder
            for name in names
            for folder in self.export(name).superseded_folders()
        ]


def _filter_current_generation(quads: DataFrame, summaries: DataFrame) -> DataFrame:
    current_generations = summaries.select("resource_key", "generation")
    return skew_join(
        quads, current_generations, *current_generations.columns, how="left_semi"
    ).select(*quads.columns)
