"""Small input tables that cover edge cases. All data, including the malformed text, is synthetic.

Keys, quads and timestamps are drawn from small pools, so ties, duplicates, cycles and boundary values are common.
"""

import hashlib
import json
import random
import zlib
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quadflow import vocabulary as vocab
from quadflow.schemas import INPUT_TABLES
from tests.builders import VOCABULARY

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
HOT_KEY = "store:archive/hot"
ROUTABLE_KEYS = [
    HOT_KEY,
    "store:archive",
    "store:maps",
    "store:lab.data/ヌ",
    "store:maps/\uff5e",
    "store:maps/\U0001f5fa",
    "store:maps/store:maps/a",
    "legacy:archive/old",
    ":archive/bare",
    *[
        f"store:{partition}/r{i}"
        for partition in ("archive", "maps")
        for i in range(12)
    ],
]
UNROUTABLE_KEYS = [
    "store:staging/new",
    "store:mapsmore/a",
    "store:Archive/a",
    "store:",
    "store:/a",
    "nocolon",
    "",
]
KEYS = ROUTABLE_KEYS + UNROUTABLE_KEYS
UNLOGGED_KEYS = ["store:archive/fresh", "store:maps/fresh", "store:archive/never"]
LABEL = "<http://example.org/label>"
LITERALS = [
    '""',
    '"a . b # c <store:maps/r1> ."',
    '"mail@example"',
    '"tagged"@EN-gb',
    '"tagged"@en-GB',
    '"quote \\" @de"',
    '"\\\\n \\n \\t \\u00e9 \\U0001F600 \\uD800 \\U00110000 \\uFEFF \\\'"',
    '"raw\ttab \u2028 \u0085 \U0001f600"@ja',
    f'"looks like {VOCABULARY.containment_graph} ."',
    '"' + "long " * 4000 + '"',
    *[
        f'"{text}"^^{VOCABULARY.term("xsd", data_type)}'
        for data_type, texts in {
            "integer": ["+7", " 7", "", "٣", "1" * 40],
            "decimal": ["-2.", ".5", ".", "1.2.3"],
            "boolean": ["true", "True"],
            "date": [
                "2024-02-29Z",
                "2023-02-29",
                "0000-01-01",
                "1582-10-10",
                "2024-01-01+14:01",
                "1900-02-29",
            ],
            "dateTime": [
                "2024-01-01T23:59:59.1234567-14:00",
                "2024-01-01T24:00:00",
                "2024-01-01T10:00:00.",
            ],
        }.items()
        for text in texts
    ],
]
MALFORMED_LINES = [
    "<a> <b> <c",
    '"s" <p> <o> .',
    "<a> <b> <c> <d> <e> .",
    "<a b> <p> <o> .",
    "<a> <b> _:c_:d .",
    "\r\r",
    ".",
]
LOG_DAYS = [
    datetime(2024, 1, 20),
    datetime(2024, 2, 1),
    datetime(2024, 2, 12),
    datetime(2024, 2, 19),
]
EXTREME_TIMESTAMPS = [
    datetime(1500, 3, 1, 1, 2, 3),
    datetime(1969, 12, 31, 23, 59, 59, 5),
    datetime(9999, 12, 31, 23, 59, 50),
]
TIME_OFFSETS = [
    timedelta(microseconds=micros)
    for micros in (0, 0, -1, 1, 500_000, 4_000_000, 60_000_000, 60_000_001)
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from `tables` are written empty."""
    for name, ddl in INPUT_TABLES.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[data_type])
                for column, data_type in map(str.split, ddl.split(", "))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    log = _generate_log(rng)
    quad = (f"<{HOT_KEY}>", VOCABULARY.contains, "<far>", VOCABULARY.containment_graph)
    arrival = datetime(2024, 3, 5)
    extremes = list(zip([-(2**63), -1, 2**62], EXTREME_TIMESTAMPS))
    extreme_records = [
        (seq, ts, arrival, HOT_KEY, " ".join([*quad, "."])) for seq, ts in extremes
    ]
    return {
        "app_settings": build_settings_rows(),
        "change_records": _records(rng, 900)
        + [(seq, vocab.CONTAINMENT_ADD, *rest) for seq, *rest in extreme_records],
        "aggregate_records": [(seq, *rest) for seq, _, *rest in _records(rng, 500)]
        + extreme_records,
        "cache_records": [(seq, *rest) for seq, _, *rest in _records(rng, 70)],
        "change_log": log + [(seq, HOT_KEY, ts, "A", *quad) for seq, ts in extremes],
        "journal_files": _generate_journal_files(rng),
        "cache_files": _generate_cache_files(rng, log),
        "sent_events": _generate_sent_events(rng),
        "activity_records": [(seq, *rest) for seq, _, *rest in _records(rng, 40)],
    }


def build_settings_rows() -> list[tuple]:
    """Build settings rows for three valid profiles and several draft profiles."""

    def build_partition_properties(*names: str) -> dict[str, str]:
        return {
            f"store.partitions.{name}.{suffix}": value
            for name in names
            for suffix, value in (
                ("data", f"/data/{name}"),
                ("baseUrl", f"https://{name}.example/id-"),
            )
        }

    live_properties = build_partition_properties("archive", "maps", "lab.data")
    profiles = {
        "live": live_properties
        | {
            "store.aggregateSeconds": "4",
            "store.partitions.staging.baseurl": "miscased",
        },
        "direct": live_properties | {"store.aggregateSeconds": "0"},
        "planned": live_properties | build_partition_properties("staging"),
        "signed": {"store.aggregateSeconds": "+0009223372036854775807"},
        "overflow": {
            "store.aggregateSeconds": "9223372036854775808",
            "store.partitions.data": "x",
        },
        "line_end": {"store.aggregateSeconds": "4\n"},
        "nameless": {"store.partitions.baseUrl": "x", "store.partitions.a.data": "x"},
        "halves": {
            "store.partitions.a.baseUrl.data": "",
            "store.partitions.B.baseUrl": "x",
        }
        | build_partition_properties("data"),
    }
    return [
        (profile, name, value)
        for profile, properties in profiles.items()
        for name, value in properties.items()
    ]


def _random_key(rng: random.Random, candidates: list) -> str | None:
    return HOT_KEY if rng.random() < 1 / 3 else rng.choice(candidates)


def _random_log_time(rng: random.Random, days: list[datetime] = LOG_DAYS) -> datetime:
    return rng.choice(days) + rng.choice(TIME_OFFSETS)


def _random_quad(rng: random.Random, key: str) -> tuple[str, str, str, str]:
    subject = (
        f"<{key}>" if rng.random() < 0.9 else rng.choice(["_:b1", "<store:maps#it>"])
    )
    target = f"<{rng.choice(KEYS + UNLOGGED_KEYS)}>"
    timestamp_literal = (
        f'"{_random_log_time(rng):%Y-%m-%dT%H:%M:%S}Z"^^{VOCABULARY.date_time}'
    )
    templates = [
        (
            3,
            VOCABULARY.type,
            [VOCABULARY.direct_container, "<m:a>", "<m:a/b>"],
            VOCABULARY.server_graph,
        ),
        (1, VOCABULARY.modified, [timestamp_literal], VOCABULARY.server_graph),
        (2, VOCABULARY.type, ["<t:a>", "<t:a-b>", '"no type"'], VOCABULARY.user_graph),
        (
            3,
            VOCABULARY.inbox,
            ["<i:a>", "<i:a/b>", "<i:b>", '"no inbox"'],
            VOCABULARY.user_graph,
        ),
        (
            1,
            VOCABULARY.membership_resource,
            [subject, f"<{HOT_KEY}>"],
            VOCABULARY.user_graph,
        ),
        (1, VOCABULARY.has_member_relation, ["<r:a>", "<r:b>"], VOCABULARY.user_graph),
        (
            1,
            "<store:maps/see>",
            [target, target[:-1] + "#part>"],
            VOCABULARY.user_graph,
        ),
        (5, LABEL, [*LITERALS, "_:b2", "<x:\\u0041>"], VOCABULARY.user_graph),
        (3, VOCABULARY.contains, [target], VOCABULARY.containment_graph),
        (1, "<r:a>", [target], VOCABULARY.membership_graph),
        (1, LABEL, [target], "<store:maps>"),
    ]
    _, predicate, objects, graph = rng.choices(
        templates, [template[0] for template in templates]
    )[0]
    return subject, predicate, rng.choice(objects), graph


def _generate_log(rng: random.Random) -> list[tuple]:
    changes = []
    for _ in range(900):
        key = _random_key(rng, KEYS)
        quad = _random_quad(rng, key)
        # Some resources stop receiving updates early and have their types deleted.
        is_retired = KEYS.index(key) % 5 == 4
        days = LOG_DAYS[:2] if is_retired else LOG_DAYS
        for _ in range(rng.choice([1, 1, 2, 4])):
            op = (
                "D"
                if is_retired and quad[3] == VOCABULARY.server_graph
                else rng.choice("AAD")
            )
            changes.append((key, _random_log_time(rng, days), op, *quad))
    for malformed_term in ['"open', "<a> <b>", "_:", '"x"@', "<a>\n", '"\\x"']:
        changes.append(
            (
                HOT_KEY,
                LOG_DAYS[0],
                "D",
                "<s>",
                LABEL,
                malformed_term,
                VOCABULARY.user_graph,
            )
        )
    entries = [
        (seq, *change)
        for seq, change in zip(rng.sample(range(10_000), len(changes)), changes)
    ]
    return entries + rng.sample(entries, 100)


def _generate_nquads_line(rng: random.Random, quad: tuple) -> str:
    separator = rng.choice([" ", " ", " ", "\t ", ""])
    return (
        rng.choice(["", "", " "])
        + separator.join([*filter(None, quad), "."])
        + rng.choice(["", "", "", " # \r<x> ."])
    )


def _text(rng: random.Random, quads: list[tuple]) -> str | None:
    lines = [_generate_nquads_line(rng, quad) for quad in quads]
    lines += rng.sample(["", " \t", "# note", *lines], rng.choice([0, 0, 1, 2]))
    if rng.random() < 0.1:
        lines += rng.sample(MALFORMED_LINES, 2)
    rng.shuffle(lines)
    newline = rng.choice(["\n", "\n", "\r\n"])
    return (
        None
        if rng.random() < 0.05
        else newline.join(lines) + rng.choice(["", newline, "\r"])
    )


def _records(rng: random.Random, count: int) -> list[tuple]:
    start_times = [datetime(2024, 3, day, 23, 59, 56) for day in (3, 10, 17)]
    delays = [
        0,
        0,
        0.001,
        0.5,
        2,
        3.999999,
        4,
        8,
        -30,
        -90_000,
        3_600,
        3_604,
        86_400,
        86_400.000001,
    ]
    records = []
    while len(records) < count:
        key, topic = _random_key(rng, [*KEYS, *UNLOGGED_KEYS, None]), rng.choice(
            list(vocab.CHANGE_TOPICS)
        )
        ts = (
            rng.choice(start_times)
            + timedelta(seconds=rng.randrange(0, 14, 2))
            + rng.choice(TIME_OFFSETS)
        )
        graphs = [VOCABULARY.graph_of(topic)] * 8 + [
            VOCABULARY.membership_graph,
            VOCABULARY.user_graph,
            "_:g",
            None,
        ]
        objects = (
            [f"<{child_key}>" for child_key in KEYS[:4]] * 6 + LITERALS[:9] + ["_:b"]
        )
        use_unknown_graph = key == UNLOGGED_KEYS[-1]
        quads = [
            (
                f"<{key}>",
                VOCABULARY.contains,
                rng.choice(objects),
                "<g>" if use_unknown_graph else rng.choice(graphs),
            )
            for _ in range(rng.choice([0, 1, 1, 1, 3]))
        ]
        payload = _text(rng, quads)
        for _ in range(rng.choice([1, 1, 1, 3])):
            records.append(
                (topic, ts, ts + timedelta(seconds=rng.choice(delays)), key, payload)
            )
    return [
        (seq, *record)
        for seq, record in zip(rng.sample(range(10_000), len(records)), records)
    ]


def _generate_journal(rng: random.Random, key: str) -> str | None:
    timestamps = [
        "2024-01-02T03:04:05Z",
        "2024-01-02T03:04:05.5Z",
        "2024-02-29T23:59:59.999999Z",
    ] * 5
    timestamps += [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00.1234567Z",
    ]
    quads = [_random_quad(rng, key) for _ in range(4)]
    lines = rng.choice([[], [], ["preamble", "TC ."]])
    for _ in range(rng.randrange(6)):
        block = [
            f'H modified "{rng.choice(timestamps)}"^^{VOCABULARY.date_time_stamp} .',
            "TX .",
        ]
        block += [
            f"{rng.choice('AAD')} {_generate_nquads_line(rng, rng.choice(quads))}"
            for _ in range(rng.randrange(4))
        ]
        block += rng.choice([["TC ."]] * 8 + [[], ["TA ."], ["TC .", "TC ."]])
        if rng.random() < 0.4:
            block.insert(
                rng.randrange(1, len(block) + 1),
                rng.choice(["", "", "", " ", "# c", "A <s> <p> <o> ."]),
            )
        lines += block
    newline = rng.choice(["\n", "\r\n"])
    return (
        None
        if rng.random() < 0.05
        else newline.join(lines) + rng.choice(["", newline, "\r"])
    )


def _generate_journal_files(rng: random.Random) -> list[tuple]:
    files = []
    for key in KEYS:
        checksum = f"{zlib.crc32(key.encode()):x}"
        digest = hashlib.md5(key.encode()).hexdigest()
        partition = key.partition(":")[2].split("/")[0]
        canonical_path = f"/data/{partition}/{checksum[:2]}/{checksum[2:4]}/{checksum[4:6]}/{digest}/resource.rdfp"
        paths = rng.choice(
            [
                [canonical_path],
                [canonical_path],
                [canonical_path, canonical_path + ".old"],
                [canonical_path.upper()],
            ]
        )
        files += [(path, key, _generate_journal(rng, key)) for path in paths]
    return files + [
        (f"/copies/{i}", HOT_KEY, _generate_journal(rng, HOT_KEY)) for i in range(30)
    ]


def _generate_cache_files(rng: random.Random, log: list[tuple]) -> list[tuple]:
    json_fragments = [
        '"type": ["b", "a", "b"], "generatedAtTime": ["2024-01-02T00:00:00.50Z", "2024-01-02T00:00:00.5Z"]',
        '"@type": "m", "inbox": "\\u0069", "modified": "2024-02-29T01:02:03.000004Z"',
        '"other": {"@id": 1, "a": 1, "a": 2}, "type": null, "inbox": null',
        '"Inbox": 1, "TYPE": 2, "corrupt": "x", "end_marker": {}',
        '"inbox": 5, "inbox": "last"',
        '"inbox": {"a": 1, "a": 2}, "inbox": "last"',
        '"inbox": "first", "inbox": null',
        '"inbox": {"a": 1, "a": 2}',
        '"inbox": 5',
        '"@type": ["m"]',
        '"type": "a"',
        '"type": "[]"',
        '"type": ["a", 1]',
        '"type": ["a", null]',
        '"type": [], "generatedAtTime": []',
        '"generatedAtTime": ["2024-01-02"]',
        '"modified": "2023-02-29T00:00:00Z"',
        '"@id": "store:archive/else"',
        '"@id": null',
        '"@id": true',
    ]
    summaries = ['\n {"@id": ID,\n' + fragment + "}\n" for fragment in json_fragments]
    summaries += ["", " ", "null", "{}", '[{"@id": ID}]', '{"@id": ID} x']
    summaries += ['{"@id": ID},{}', '{"@id": ID', "{'@id': ID}", "7"]
    files = []
    for index, key in enumerate(
        ROUTABLE_KEYS[:-2] + UNROUTABLE_KEYS[:2] + UNLOGGED_KEYS
    ):
        quads = [entry[4:] for entry in log if entry[1] == key and entry[3] == "A"][
            :12
        ] + [("<s>", "<p>", "<o>", None)]
        summary = (
            summaries[index].replace("ID", json.dumps(key))
            if index < len(summaries)
            else None
        )
        files.append(
            (
                key,
                _random_log_time(rng, [datetime(2024, 1, 1), *LOG_DAYS]),
                _text(rng, quads),
                summary,
            )
        )
    return files


def _generate_sent_events(rng: random.Random) -> list[tuple]:
    events = []
    for seq in rng.sample(range(10_000), 400):
        key = _random_key(rng, [*KEYS, *UNLOGGED_KEYS, None])
        target = rng.choice(
            [str(key), f"https://archive.example/id-{str(key).removeprefix('store:')}"]
        )
        body = json.dumps(
            {"id": _random_key(rng, [f"e{i}" for i in range(300)]), "object": target}
        )
        malformed_bodies = [
            None,
            body[:-1],
            body + "{}",
            f"[{body}]",
            body[:-1] + ', "id": 7}',
            '{"id": 7,' + body[1:],
            "{}",
        ]
        events.append(
            (
                seq,
                _random_log_time(rng),
                key,
                rng.choice([body] * 14 + malformed_bodies),
            )
        )
    return events + rng.sample(events, 30)
