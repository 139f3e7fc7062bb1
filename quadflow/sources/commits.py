"""Folders updated through atomic commits, so that jobs can safely retry failed writes.

Spark writes each commit to a hidden staging folder, which is then renamed to the next commit number. As with streaming
checkpoints, the file system must support atomic folder renames. Each commit references its parent. Nothing is ever
overwritten or deleted: superseded commits are retained until an operator expires them.
"""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from threading import RLock
from uuid import uuid4

from pyspark.sql import SparkSession

from quadflow.sources import files

_COMMIT_PREFIX = "commit="
# A writer only retries its most recent batches. The label prefix before the first hyphen identifies the writer.
_LABELS_PER_WRITER = 64
# TTL of the cached commit number. After longer idle periods, other writers' commits may have expired, leaving gaps.
_TRUSTED_SECONDS = 600


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to a table whose content the current write depends on."""


@dataclass(frozen=True)
class Commit:
    """Commit metadata, stored in the manifest in the commit's folder.

    `previous` is the parent commit number, if any. `recent` maps recent labels to their commit numbers. `ranges` holds
    the min and max bucket of each file, if the files were partitioned by bucket.
    """

    number: int
    previous: int | None
    label: str
    size: int
    recent: dict[str, int]
    ranges: dict[str, list[int]] | None


class CommitFolder:
    """A folder of numbered commits in any file format. While active, it probes for new commits instead of listing."""

    manifest = "_commit.json"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._lock = RLock()
        self._last_number = 0
        self._trusted_until = 0.0
        self._manifests: dict[int, Commit] = {}

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        with self._lock:
            if not self._last_number or time.monotonic() >= self._trusted_until:
                self._last_number = max(self._listed_numbers(), default=0)
            while files.exists(self.spark, self._folder(self._last_number + 1)):
                self._last_number += 1
            self._trusted_until = time.monotonic() + _TRUSTED_SECONDS
            return self._load(self._last_number) if self._last_number else None

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current content, oldest first."""
        with self._lock:
            commits = list(self._chain())[::-1]
            self._manifests = {commit.number: commit for commit in commits}
            return commits

    def live_folders(self) -> list[str]:
        """Return the folders of the live commits."""
        return [self._folder(commit.number) for commit in self.live_commits()]

    def superseded_folders(self) -> list[str]:
        """Return the commit folders that new readers no longer need and that a retention policy can expire."""
        all_numbers = self._listed_numbers()
        live_numbers = {commit.number for commit in self.live_commits()}
        return [
            self._folder(number) for number in all_numbers if number not in live_numbers
        ]

    def labels(self, prefix: str = "") -> dict[str, int]:
        """Map the recent labels that start with `prefix` to their commit numbers, oldest first."""
        recent = latest.recent if (latest := self.latest()) else {}
        return {
            label: number
            for label, number in recent.items()
            if label.startswith(prefix)
        }

    def has(self, label: str) -> bool:
        """Return whether `label` is among its writer's recent labels. Labels are preserved across content rewrites."""
        return label in self.labels()

    def mark(self, label: str) -> None:
        """Record a label with an empty commit."""
        self._append(self._new_staging(label), label)

    def replace_with(
        self,
        write_fn: Callable[[str], None],
        label: str = "all",
        base_commits: list[Commit] | None = None,
    ) -> str:
        """Atomically replace all content with the output of `write_fn` and return the committed folder.

        If `write_fn` fails or is interrupted, readers still see the old content. If the new content is derived from
        the old, pass the live commits captured before the read as `base_commits`, so that no later commit can be lost.
        """
        return self._folder(
            self._supersede(
                self.live_commits() if base_commits is None else base_commits,
                write_fn,
                label,
            ).number
        )

    def _append(self, staging: str, label: str, ranges: dict | None = None) -> Commit:
        with self._lock:
            latest = self.latest()
            return self._commit(
                staging, label, latest, latest and latest.number, ranges
            )

    def _supersede(
        self,
        to_replace: list[Commit],
        write_fn: Callable[[str], dict | None],
        label: str,
    ) -> Commit:
        """Replace the latest commits with the files that `write_fn` stages and the bucket ranges it returns."""
        ranges = write_fn(staging := self._new_staging(label))
        with self._lock:
            latest = self.latest()
            if latest != (to_replace[-1] if to_replace else None):
                raise ConcurrentWriteError(
                    f"{self.path} changed while it was being rewritten"
                )
            return self._commit(
                staging,
                label,
                latest,
                to_replace[0].previous if to_replace else None,
                ranges,
            )

    def _commit(
        self,
        staging: str,
        label: str,
        latest: Commit | None,
        parent: int | None,
        ranges: dict | None,
    ) -> Commit:
        number, recent = (latest.number + 1, dict(latest.recent)) if latest else (1, {})
        writer_labels = [
            name for name in recent if name.partition("-")[0] == label.partition("-")[0]
        ]
        for name in {label, *writer_labels[: 1 - _LABELS_PER_WRITER]}:
            recent.pop(name, None)
        commit = Commit(
            number,
            parent,
            label,
            files.size(self.spark, staging),
            recent | {label: number},
            ranges,
        )
        files.create(
            self.spark,
            f"{staging}/{self.manifest}",
            json.dumps(asdict(commit)).encode(),
        )
        files.move(self.spark, staging, self._folder(number))
        self._last_number = number
        return commit

    def _chain(self) -> Iterator[Commit]:
        commit = self.latest()
        while commit:
            yield commit
            commit = commit.previous and self._load(commit.previous)

    def _load(self, number: int) -> Commit:
        if commit := self._manifests.get(number):
            return commit
        return Commit(
            **json.loads(
                files.read_bytes(self.spark, f"{self._folder(number)}/{self.manifest}")
            )
        )

    def _listed_numbers(self) -> list[int]:
        names = files.child_names(self.spark, self.path)
        return [
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in names
            if name.startswith(_COMMIT_PREFIX)
        ]

    def _folder(self, number: int) -> str:
        """Return a commit's path. Names sort in commit order, and Spark reads them as the partition column `commit`."""
        return f"{self.path}/{_COMMIT_PREFIX}{number:012d}"

    def _new_staging(self, label: str) -> str:
        return f"{self.path}/_staging-{uuid4().hex}-{label}"
