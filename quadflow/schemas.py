"""Explicit schemas for the input tables, topics and stored tables. Schemas are never inferred from files."""

QUAD_COLUMNS = ("s", "p", "o", "g")
RESOURCE_QUAD_COLUMNS = ("resource_key", *QUAD_COLUMNS)
ENTRY_COLUMNS = ("seq", "resource_key", "commit_ts", "op", *QUAD_COLUMNS)

QUAD_FIELDS = "s string, p string, o string, g string"
RESOURCE_QUAD_FIELDS = f"resource_key string, {QUAD_FIELDS}"

RECORD_SCHEMA = "seq bigint, ts timestamp_ntz, arrived_at timestamp_ntz, resource_key string, payload string"
CHANGE_RECORD_SCHEMA = "seq bigint, topic string, ts timestamp_ntz, arrived_at timestamp_ntz, resource_key string, payload string"
# A record on the aggregate topic. Records `recovered` from quarantine arrive long after their window has closed.
FORWARDED_RECORD_SCHEMA = f"{RECORD_SCHEMA}, recovered boolean"
# A record on the cache topic. `closed_at` is the window's close time, set if a running service closed the window.
REFRESH_REQUEST_SCHEMA = f"{RECORD_SCHEMA}, window_start timestamp_ntz, record_count bigint, closed_at timestamp_ntz"
# A record generated for a topic by a maintenance job; the broker assigns its offset and timestamps.
OUTGOING_RECORD_SCHEMA = "topic string, resource_key string, payload string"
# `origin` is the topic, partition and offset of a record that came from a broker.
REJECT_SCHEMA = f"{CHANGE_RECORD_SCHEMA}, stage string, reason string, first_bad_line bigint, bad_lines bigint, origin string"

ENTRY_SCHEMA = f"seq bigint, resource_key string, commit_ts timestamp_ntz, op string, {QUAD_FIELDS}"
# `logged_at` is the arrival time of the entry's source record, or null for imported history.
LOGGED_ENTRY_SCHEMA = f"{ENTRY_SCHEMA}, logged_at timestamp_ntz"

SUMMARY_SCHEMA = (
    "resource_key string, model string, types array<string>, inbox string, "
    "generated_at array<timestamp_ntz>, modified timestamp_ntz"
)
EVENT_SCHEMA = (
    "seq bigint, resource_key string, window_start timestamp_ntz, record_count bigint, external_id string, "
    "quad_count bigint, graphs array<string>, snapshot_quads bigint, modified timestamp_ntz, body string"
)

INPUT_TABLES = {
    "change_records": CHANGE_RECORD_SCHEMA,
    "aggregate_records": RECORD_SCHEMA,
    "cache_records": RECORD_SCHEMA,
    "activity_records": RECORD_SCHEMA,
    "change_log": ENTRY_SCHEMA,
    "journal_files": "file_path string, resource_key string, journal string",
    "cache_files": "resource_key string, written_at timestamp_ntz, nquads string, summary string",
    "sent_events": "seq bigint, sent_at timestamp_ntz, resource_key string, body string",
    "app_settings": "profile string, setting_name string, setting_value string",
}
