"""Parquet tables built on `CommitFolder`, with idempotent appends, size-tiered compaction and key lookups."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import cached_property, partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadflow.functions.hashes import bucket_hash
from quadflow.operators.lookup import Lookup, build_bucket_filter
from quadflow.sources import files
from quadflow.sources.commits import Commit, CommitFolder, ConcurrentWriteError
from quadflow.sources.splits import small_splits

SEED = "seed"

# A lookup reads one Parquet page per key, so tables that are read by key use small pages.
_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
_BYTES_PER_LOOKUP = 8 * 1024
_BUCKETS_PER_SCAN = 500
# Above this many keys, query planning takes longer than a full scan.
_MAX_LOOKUPS = 50_000


class Table(CommitFolder):
    """A Parquet table with a declared schema.

    `identity` lists the columns that `add` uses to deduplicate against existing rows. With `bucket_by`, files are
    sorted by `bucket`, a hash of those columns, and seeds, overwrites and compactions are range-partitioned by it.
    `condense` drops obsolete rows from the consecutive commits being compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        identity: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        fold_after: int = 8,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.identity = list(identity)
        self.bucket_by = list(bucket_by)
        self.fold_after = fold_after
        self.condense = condense

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column names to SQL types."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    def read(self, lookup: Lookup | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `lookup`."""
        return self.scan(lookup).selectExpr(*self.columns)

    def scan(
        self, lookup: Lookup | None = None, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Like `read`, but include the `bucket` and `commit` columns. `commits` defaults to the live commits.

        A lookup prunes files and pages that cannot contain its keys, or uses a full scan if it would read most of them.
        """
        commits = self.live_commits() if commits is None else commits
        max_keys = min(
            _MAX_LOOKUPS, sum(commit.size for commit in commits) // _BYTES_PER_LOOKUP
        )
        if lookup and [lookup.key] == self.bucket_by and lookup.count <= max_keys:
            buckets = lookup.buckets
            chunks = [
                buckets[i : i + _BUCKETS_PER_SCAN]
                for i in range(0, len(buckets), _BUCKETS_PER_SCAN)
            ]
            scans = [
                self._scan(self._paths_with(commits, chunk)).filter(
                    build_bucket_filter(chunk)
                )
                for chunk in chunks
            ]
            return lookup.restrict(reduce(DataFrame.union, scans, self._scan([])))
        rows = self._scan(
            [self._folder(commit.number) for commit in commits if commit.size]
        )
        return lookup.restrict(rows) if lookup else rows

    def read_batch(self, batch_label: str) -> DataFrame:
        """Return the rows written under a recent batch label."""
        return self._scan([self._folder(self.labels()[batch_label])]).selectExpr(
            *self.columns
        )

    def seed(self, rows: DataFrame) -> None:
        """Write the table's initial rows. No-op if the table already has a commit."""
        if not self.latest():
            self._supersede([], partial(self._write_clustered, rows), SEED)

    def add(self, rows: DataFrame, batch_label: str | None = None) -> None:
        """Append rows idempotently. Missing columns are stored as null.

        A labelled batch, such as a micro-batch, is written once and skipped on retries without being evaluated.
        Without `batch_label`, rows are deduplicated against the table using `unseen`.
        """
        if batch_label is not None and self.has(batch_label):
            return
        # Compact before appending, so that the latest batch is never superseded while a retry may still read it.
        self.fold()
        label = batch_label or "rows"
        self._write(
            rows if batch_label else self.unseen(rows),
            staging_dir := self._new_staging(label),
        )
        self._append(staging_dir, label)

    def add_each(
        self, rows: DataFrame, batch_id_col: Column, get_label: Callable[[int], str]
    ) -> Iterator[str]:
        """Write multiple batches in a single pass, then commit them one at a time in `batch_id_col` order.

        Yields each batch's label once it is visible. Batches that are already committed are skipped.
        """
        staging_dir = self._new_staging("batches")
        self._write(
            rows.withColumn("batch", batch_id_col), staging_dir, split_by=["batch"]
        )
        partition_dirs = [
            name
            for name in files.child_names(self.spark, staging_dir)
            if name.startswith("batch=")
        ]
        for batch_id in sorted(
            int(name.removeprefix("batch=")) for name in partition_dirs
        ):
            if not self.has(get_label(batch_id)):
                yield self._append(
                    f"{staging_dir}/batch={batch_id}", get_label(batch_id)
                ).label

    def replace(
        self,
        rows: DataFrame,
        label: str = "all",
        check: Callable[[DataFrame], None] | None = None,
        read_commits: list[Commit] | None = None,
        shuffle: bool = True,
    ) -> DataFrame:
        """Overwrite the table with the rows and read them back.

        `check` validates the staged rows and can raise to abort, leaving the old data in place. See `replace_with`.
        Set `shuffle=False` to skip repartitioning rows that are already well partitioned.
        """

        def write_and_validate(staging_dir: str) -> dict | None:
            bucket_ranges = self._write_clustered(rows, staging_dir, shuffle)
            if check is not None:
                check(self.spark.read.schema(self.schema).parquet(staging_dir))
            return bucket_ranges

        return self._scan(
            [self.replace_with(write_and_validate, label, read_commits)]
        ).selectExpr(*self.columns)

    def fold(self) -> None:
        """Compact the most recent commits once there are at least `fold_after` and none dominates in size.

        Rows are only rewritten into a commit several times larger, so the live commit count grows logarithmically with
        table size, and a base commit is not rewritten until several times its size has been appended.
        """
        candidates = self.live_commits()
        while len(candidates) >= self.fold_after:
            sizes = [commit.size for commit in candidates]
            if max(sizes) * self.fold_after <= 2 * sum(sizes):
                rows = self.condense(self.scan(commits=candidates))
                # If another stream appended concurrently, defer compaction to the next batch.
                with suppress(ConcurrentWriteError):
                    self._supersede(
                        candidates, partial(self._write_clustered, rows), "folded"
                    )
                return
            candidates = candidates[1:]

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows not yet in the table, using a null-safe anti join on the identity columns."""
        if not self.latest():
            return rows
        join_keys = self.identity or list(self.columns)
        existing_df = self.scan().selectExpr(
            *[f"{name} AS stored_{name}" for name in join_keys]
        )
        join_condition = F.expr(
            " AND ".join(f"{name} <=> stored_{name}" for name in join_keys)
        )
        return self._conformed(rows).join(existing_df, join_condition, "left_anti")

    def _conformed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        input_cols = set(rows.columns)
        casts = [
            f"CAST({c if c in input_cols else 'NULL'} AS {dtype}) {c}"
            for c, dtype in self.columns.items()
        ]
        return rows.selectExpr(*casts, *extra_exprs)

    def _write(
        self, rows: DataFrame, folder: str, split_by: Sequence[str] = ()
    ) -> None:
        rows = self._conformed(rows, *split_by)
        options = files.PARQUET_OPTIONS
        if self.bucket_by:
            rows = rows.withColumn(
                "bucket", bucket_hash(*self.bucket_by)
            ).sortWithinPartitions(*split_by, "bucket")
            options = options | _PAGE_OPTIONS
        with small_splits(self.spark):
            rows.write.options(**options).partitionBy(*split_by).parquet(folder)

    def _write_clustered(
        self, rows: DataFrame, folder: str, shuffle: bool = True
    ) -> dict | None:
        """Write rows clustered by bucket and return each file's bucket range. A hot key spans multiple files."""
        if not self.bucket_by:
            return self._write(rows, folder)
        range_keys = bucket_hash(*self.bucket_by), F.xxhash64(*self.columns)
        self._write(
            self._conformed(rows).repartitionByRange(*range_keys) if shuffle else rows,
            folder,
        )
        by_file = (
            self.spark.read.schema("bucket bigint")
            .parquet(folder)
            .groupBy("_metadata.file_name")
        )
        return {
            name: bounds
            for name, *bounds in by_file.agg(F.min("bucket"), F.max("bucket")).collect()
        }

    def _paths_with(
        self, commits: Sequence[Commit], buckets: Sequence[int]
    ) -> list[str]:
        """Return the files and directories that may contain any of `buckets`, which must be sorted."""
        paths = [
            self._folder(commit.number)
            for commit in commits
            if commit.size and commit.ranges is None
        ]
        for commit in commits:
            for file_name, (min_bucket, max_bucket) in (commit.ranges or {}).items():
                if bisect_left(buckets, min_bucket) < bisect_right(buckets, max_bucket):
                    paths.append(f"{self._folder(commit.number)}/{file_name}")
        return paths

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._conformed(
                self.spark.range(0).limit(0), "0L AS bucket", "0L AS commit"
            )
        reader = self.spark.read.schema(f"{self.schema}, bucket bigint, commit bigint")
        return reader.options(basePath=self.path, pathGlobFilter="*.parquet").parquet(
            *paths
        )


class KeyedTable(Table):
    """A merge-on-read table that returns the latest committed row per key. Upserts write only the incoming rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_after: int = 8,
    ):
        super().__init__(
            spark,
            path,
            schema,
            bucket_by=key,
            fold_after=fold_after,
            condense=self._latest_rows,
        )

    def read(self, lookup: Lookup | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered to the keys in `lookup`."""
        rows = self.scan(lookup, commits := self.live_commits())
        return (self._latest_rows(rows) if len(commits) > 1 else rows).selectExpr(
            *self.columns
        )

    def add(self, rows: DataFrame, batch_label: str | None = None) -> None:
        """Upsert the rows, which must have unique keys. A labelled batch is applied only once."""
        super().add(rows, batch_label or f"rows-{uuid4().hex}")

    def _latest_rows(self, rows: DataFrame) -> DataFrame:
        values = F.struct(
            *[name for name in self.columns if name not in self.bucket_by]
        )
        latest_df = rows.groupBy("bucket", *self.bucket_by).agg(
            F.max_by(values, "commit").alias("latest")
        )
        return latest_df.select(*self.bucket_by, "latest.*")
