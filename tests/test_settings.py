"""Tests for properties files, settings validation and vocabulary migration."""

import pytest

from quadflow.operators import migration
from quadflow.settings import Partition, Settings, SettingsError
from quadflow.sources.inputs import read_settings
from quadflow.sources.properties import load_settings, read_properties, write_properties
from quadflow.streaming.runner import running
from quadflow.vocabulary import STANDARD_NAMESPACES, Vocabulary, names
from tests.builders import (
    VOCABULARY,
    PROPERTIES,
    timestamp_at,
    make_change_record,
    make_entry,
    log,
    records,
    rows,
)


def test_load_settings_parses_partitions_interval_and_brokers(spark, tmp_path):
    path = tmp_path / "app.properties"
    path.write_text(
        "# comment\nkafka.bootstrapServers = a:1,b:2\nstore.aggregateSeconds:10\n"
        "store.partitions.lab.data.data = /srv/\\\n  lab\nstore.partitions.lab.data.baseUrl http://lab.example:8080/\n"
    )
    partitions = {"lab.data": Partition("/srv/lab", "http://lab.example:8080/")}
    assert load_settings(spark, str(path)) == Settings(partitions, 10, "a:1,b:2")


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_settings(spark, str(tmp_path / "absent.properties"))


def test_properties_round_trip(spark, tmp_path):
    properties = {"a b=c": " 4 ", "#x": "é\U0001f600\n\\", "empty": ""}
    write_properties(spark, str(tmp_path / "copy.properties"), properties)
    assert read_properties(spark, str(tmp_path / "copy.properties")) == properties


@pytest.mark.parametrize(
    ("written", "seconds", "debounces"),
    [(None, 1, True), ("0", 0, False), ("-1", -1, False)],
)
def test_aggregate_interval_controls_debouncing(written, seconds, debounces):
    settings = Settings.from_properties(
        {"store.aggregateSeconds": written} if written else {}
    ).require_valid()
    assert (settings.aggregate_seconds, settings.debounces) == (seconds, debounces)


@pytest.mark.parametrize(
    ("name", "value", "complaint"),
    [
        ("store.partitions.other.baseUrl", "https://other.example/", "other"),
        ("store.partitions.data", "/data", "names no partition"),
        ("vocabulary.lpd", "http://www.w3.org/ns/ldp#", "lpd is unknown"),
        ("store.aggregateSeconds", "4 ", "whole number"),
        ("store.aggregateSeconds", str(2**63), "whole number"),
    ],
)
def test_invalid_settings_are_rejected(name, value, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_properties(PROPERTIES | {name: value}).require_valid()


def test_unknown_profile_raises_error(spark, awkward):
    with pytest.raises(SettingsError, match="no profile"):
        read_settings(spark, awkward, "absent")


def test_migration_rewrites_iris_and_datatypes_but_preserves_text(spark):
    new_vocab = Vocabulary(scheme="repo", **STANDARD_NAMESPACES)
    literal = f'"say \\"{VOCABULARY.type}\\"^^<store:x>"'
    line_template = (
        "<{0}:a>\t{1.type}" + literal + '^^{1.date_time} <Store:g> . # "<store:a>\r\n'
    )
    before = line_template.format("store", VOCABULARY)
    after = line_template.format("repo", new_vocab)
    records_df = records(
        spark,
        make_change_record(1, payload=before * 2),
        make_change_record(2, None, payload="<store:a>"),
    )
    migrated_df = migration.migrate_records(records_df, VOCABULARY, new_vocab)
    assert rows(migrated_df, "seq", "resource_key", "payload") == [
        (1, "repo:books/shelf", after * 2),
        (2, None, "<store:a>"),
    ]
    migrated_df = migration.migrate_entries(
        log(
            spark,
            make_entry(1, o=f"{literal}^^{VOCABULARY.date_time}"),
            make_entry(2, o=literal),
        ),
        VOCABULARY,
        new_vocab,
    )
    assert rows(migrated_df, "seq", "p", "o") == [
        (1, new_vocab.type, f"{literal}^^{new_vocab.date_time}"),
        (2, new_vocab.type, literal),
    ]
