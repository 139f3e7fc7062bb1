"""Round-trip tests for the file store formats."""

import json
from pathlib import Path

from quadflow import schemas
from quadflow.cli import main
from quadflow.functions import keys
from quadflow.jobs import stages
from quadflow.operators import state
from quadflow.sources.inputs import read_table
from quadflow.store import Store
from tests.builders import (
    VOCABULARY,
    SHELF_KEY,
    make_change_record,
    make_entry,
    evaluate_column_function,
    frame,
    log,
    records,
    rows,
)
from tests.faults import failing_commit

JOURNAL_FILES = schemas.INPUT_TABLES["journal_files"]
HEADER = f'H modified "2024-03-01T00:00:00Z"^^{VOCABULARY.date_time_stamp} .'


def read_exported_text(store, name: str, pattern: str = "part-*") -> str:
    (folder,) = store.export(name).live_folders()
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).glob(pattern))
    )


def test_backup_and_restore_recover_all_but_corrupt_block(
    spark, store, tmp_path, capsys
):
    # The second entry's object term is intentionally malformed.
    store.log.seed(
        log(
            spark,
            make_entry(1),
            make_entry(2, ts=1, o='"open'),
            make_entry(3, ts=2, o="<late>"),
        )
    )
    main(["backup", store.folder])
    main(["restore", capsys.readouterr().out.strip(), str(tmp_path / "restored")])
    restored = Store(spark, str(tmp_path / "restored"))
    assert rows(restored.log.read(), "o") == [("<late>",), ("<model>",)]
    assert rows(restored.load("journal_rejects"), "resource_key", "reason") == [
        (SHELF_KEY, "damaged_block")
    ]


def test_sync_applies_external_commits_exactly_once(
    spark, store, tmp_path, properties_file
):
    def make_block(predicate: str, iri: str) -> str:
        return f"{HEADER}\nTX .\nA <{SHELF_KEY}> {predicate} <{iri}> {VOCABULARY.user_graph} .\nTC .\n"

    def sync(text: str) -> list[tuple]:
        journal.write_text(text)
        main(
            [
                "sync",
                properties_file,
                store.folder,
                str(tmp_path / "my disk"),
                "--mounted-at",
                "/data",
            ]
        )
        return rows(store.cache.summaries.read(), "types", "inbox", "snapshot_quads")

    stages.process_backlog(
        records(spark, make_change_record(1)), properties_file, store
    )
    journal = (
        tmp_path
        / "my disk"
        / "books"
        / evaluate_column_function(spark, keys.storage_path, [SHELF_KEY])[0]
        / "resource.rdfp"
    )
    journal.parent.mkdir(parents=True)
    type_block = make_block(VOCABULARY.type, "type:Shelf")
    inbox_block = make_block(VOCABULARY.inbox, "inbox:1")
    assert sync(type_block + inbox_block[:-9]) == [(["type:Shelf"], None, 3)]
    assert rows(store.load("journal_rejects"), "first_line") == [(5,)]
    with failing_commit("/log/", after=True):
        sync(type_block + inbox_block)
    assert sync(type_block + inbox_block) == [(["type:Shelf"], "inbox:1", 4)]
    assert store.log.read().count() == 3 and store.load("journal_rejects").isEmpty()
