"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from quadflow.cli import main
from quadflow.plans.catalog import PLANS
from quadflow.sources.properties import write_properties
from tests.builders import (
    PROPERTIES,
    make_change_record,
    make_entry,
    log,
    records,
    rows,
)


def test_lists_plans_with_parameters(capsys):
    main(["plans"])
    output = capsys.readouterr().out
    assert [line.split()[0] for line in output.splitlines()[::2]] == list(PLANS)
    assert "container_pages [page_size=50]" in output


def test_runs_plan_with_parameter(spark, awkward, tmp_path):
    main(
        [
            "run",
            "debounce_savings",
            awkward,
            "--set",
            "intervals=2,30",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert set(
        rows(spark.read.parquet(str(tmp_path / "result")), "interval_seconds")
    ) == {(2,), (30,)}


def test_processes_backlog_from_files(spark, store, tmp_path):
    properties_path, records_path, history_path = (
        str(tmp_path / name) for name in ("app.properties", "records", "history")
    )
    write_properties(spark, properties_path, PROPERTIES)
    records(
        spark,
        make_change_record(1),
        (2, "some.other.topic", *make_change_record(2, ts=60)[2:]),
    ).write.parquet(records_path)
    log(spark, make_entry(1)).write.parquet(history_path)
    main(
        [
            "backlog",
            properties_path,
            store.folder,
            records_path,
            "--history",
            history_path,
            "--events",
            "activity",
        ]
    )
    ((snapshot_quads, body),) = rows(
        store.topics.events.read(), "snapshot_quads", "body"
    )
    assert (snapshot_quads, json.loads(body)["type"]) == (3, ["Update"])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["serve"], "required"),
        (["serve", "absent.properties", "store"], "no such file"),
        (["run", "state_as_of", "tables", "--set", "day=1"], "no parameter day"),
        (["run", "state_as_of", "tables", "--set", "moment=soon"], "moment"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
