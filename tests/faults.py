"""Fault injection for job tests."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from quadflow.sources import files


@contextmanager
def failing_commit(table: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before (or `after`) the first commit whose path or label contains `table`."""
    original_move = files.move

    def failing_move(spark, source: str, target: str) -> None:
        (manifest,) = Path(source).glob("*commit.json")
        should_fail = table in f"{target} {json.loads(manifest.read_text())['label']}"
        if after or not should_fail:
            original_move(spark, source, target)
        if should_fail:
            raise OSError("planned failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        patch.setattr(files, "move", failing_move)
        yield
