"""Tests for the key, term, time, hash and JSON column functions. Malformed values are synthetic."""

import hashlib
import itertools
import zlib
from datetime import datetime, timedelta

from quadflow.functions import hashes, keys, terms, times
from quadflow.settings import Partition, Settings
from tests.builders import VOCABULARY, SETTINGS, evaluate_column_function, frame


def assert_function_results(
    spark, function, expected: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), data_type),
            )
        )
        == expected
    )


def test_partition_is_extracted_between_first_colon_and_next_slash(spark):
    no_partition = dict.fromkeys(
        ["store:", "store:/", "nocolon", "http://host/books/a", "", None]
    )
    assert_function_results(
        spark,
        keys.partition_of,
        {"store:books/a:b/c": "books", "a/b:c": "c", "x:y:z/a": "y:z"} | no_partition,
    )


def test_is_routable_requires_configured_partition(spark):
    partition_names = ["lab.data", "a|b", "ü (x)", "", "a/b"]
    settings = Settings(
        dict.fromkeys(partition_names, Partition("/data", "https://example.org/"))
    )
    routable = dict.fromkeys(["store:lab.data", "other:a|b/c", "store:ü (x)/\n"], True)
    unroutable = [
        "store:labxdata",
        "store:lab.data\n",
        "store:a",
        "store:/",
        "store:a/b",
        "lab.data",
        None,
    ]
    assert_function_results(
        spark,
        lambda key: keys.is_routable(key, settings),
        routable | dict.fromkeys(unroutable, False),
    )
    assert_function_results(
        spark,
        lambda key: keys.is_routable(key, Settings({})),
        {"store:": False, None: False},
    )


def test_external_id_replaces_only_internal_scheme(spark):
    expected = {
        "store:books/a": "https://books.example/books/a",
        "other:books/a": "other:books/a",
        "http://www.example.com/books/a": None,
        "store:Books/a": None,
    }
    assert_function_results(
        spark, lambda key: keys.external_id(key, SETTINGS), expected
    )
    assert_function_results(
        spark, lambda key: keys.external_id(key, Settings({})), {"store:books/a": None}
    )


def test_storage_directory_does_not_pad_checksum(spark):
    key_by_checksum_length = {}
    for key in (f"store:books/é{number * number}" for number in itertools.count()):
        key_by_checksum_length.setdefault(len(f"{zlib.crc32(key.encode()):x}"), key)
        if key_by_checksum_length.keys() >= {4, 5, 6, 7, 8}:
            break
    expected = {}
    for key in key_by_checksum_length.values():
        checksum = f"{zlib.crc32(key.encode()):x}"
        path_segments = [
            checksum[:2],
            checksum[2:4],
            checksum[4:6],
            hashlib.md5(key.encode()).hexdigest(),
        ]
        expected[key] = "/".join(["/data/books", *filter(None, path_segments)])
    assert_function_results(
        spark,
        lambda key: keys.storage_dir(key, SETTINGS),
        expected | {"store:other/a": None},
    )


def test_escapes_are_decoded_once_from_left_to_right(spark):
    expected = {
        r"\\n": "\\n",
        r"\u005Cn": "\\n",
        r"\t\b\n\r\f\"\'": "\t\b\n\r\f\"'",
        r"\u00e9\U0001F600\uFEFF\uFFFE\u0000": "é\U0001f600\ufeff\ufffe\x00",
        r"\uD83D\uDE00\U00110000": "\ufffd" * 3,
    }
    assert_function_results(spark, terms.unescape, expected)


def test_kind_of_classifies_terms(spark):
    invalid = dict.fromkeys(["<a> ", "<a>\n", '"a', "_:", '"a"@', ""], "invalid")
    assert_function_results(
        spark,
        terms.kind_of,
        {"<>": "iri", "_:a-1": "blank", '"a"^^<t>': "literal"} | invalid,
    )


def test_literals_are_validated_against_datatype(spark):
    def make_literal(datatype: str, text: str) -> str:
        return f'"{text}"^^{VOCABULARY.term("xsd", datatype)}'

    valid = {
        "integer": "-007",
        "decimal": "5.",
        "date": "1582-10-10+14:00",
        "dateTime": "2024-02-29T00:00:00.1",
    }
    invalid = {
        "integer": "1\n",
        "decimal": "+.",
        "date": "2100-02-29",
        "dateTime": "2024-01-01T00:00:60Z",
    }
    assert_function_results(
        spark,
        terms.violated_datatype,
        {make_literal(datatype, text): None for datatype, text in valid.items()},
    )
    assert_function_results(
        spark,
        terms.violated_datatype,
        {make_literal(datatype, text): datatype for datatype, text in invalid.items()},
    )


def test_windows_are_epoch_aligned_regardless_of_time_zone(spark):
    epoch = datetime(1970, 1, 1)
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 1)
    timestamps = [
        epoch - timedelta(microseconds=1),
        epoch + timedelta(seconds=7),
        dst_gap_time,
    ]
    expected = {ts: ts - (ts - epoch) % timedelta(seconds=7) for ts in timestamps}
    assert_function_results(
        spark, lambda ts: times.window_start(ts, 7), expected, "timestamp_ntz"
    )


def test_timestamp_format_and_parse_round_trip(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 0, 0, 0, 500),
        datetime.max,
    ]
    for formatter in (times.format_exact, times.format_micros):
        assert (
            evaluate_column_function(
                spark,
                lambda ts: times.parse_utc(formatter(ts)),
                timestamps,
                "timestamp_ntz",
            )
            == timestamps
        )
    invalid = ["2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T00:00:00"]
    assert_function_results(spark, times.parse_utc, dict.fromkeys(invalid))


def test_identity_digest_avoids_concatenation_collisions(spark):
    pairs = [
        ("a b", "c"),
        ("a", "b c"),
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("a", "-1"),
        (None, None),
    ]
    digests_df = frame(spark, "x string, y string", pairs).select(
        hashes.identity_digest("x", "y")
    )
    assert digests_df.distinct().count() == len(pairs)
