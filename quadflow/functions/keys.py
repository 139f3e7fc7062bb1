"""Expressions that derive partitions, IRIs, storage paths and external IDs from resource keys.

The partition mapping comes from a properties file and is inlined into the expressions, so routing needs no join.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadflow.settings import Settings, in_own_vocabulary
from quadflow.vocabulary import names


def partition_or_empty(key: Column) -> Column:
    """Extract the text between the first `:` and the next `/`, or an empty string if there is no colon."""
    return F.regexp_extract(key, r"\A[^:]*+:([^/]*+)", 1)


def partition_of(key: Column) -> Column:
    """Return the key's partition, or null if it has none."""
    return F.nullif(partition_or_empty(key), F.lit(""))


def key_to_iri(key: Column) -> Column:
    """Format the key as an N-Quads IRI term."""
    return F.concat(F.lit("<"), key, F.lit(">"))


def in_domain(key: Column) -> Column:
    """Check whether the key uses the store's own scheme."""
    return key.startswith(names().key_prefix)


def is_root(key: Column) -> Column:
    """Check whether the key identifies a partition root rather than a resource inside it."""
    return in_domain(key) & (key != names().key_prefix) & ~key.contains("/")


def is_routable(key: Column, settings: Settings) -> Column:
    """Check whether the key's partition is configured. Never returns null."""
    pattern = "|".join(
        re.escape(name) for name in settings.partitions if name and "/" not in name
    )
    return (
        key.isNotNull() & key.rlike(rf"\A[^:]*+:(?:{pattern})(?:/|\z)")
        if pattern
        else F.lit(False)
    )


def data_root(key: Column, settings: Settings) -> Column:
    """Return the data root of the key's partition, or null if the key is not routable."""
    return _lookup_by_partition(
        key,
        {name: partition.data_root for name, partition in settings.partitions.items()},
    )


def base_url(key: Column, settings: Settings) -> Column:
    """Return the base URL of the key's partition, or null if the key is not routable."""
    return _lookup_by_partition(
        key,
        {name: partition.base_url for name, partition in settings.partitions.items()},
    )


@in_own_vocabulary
def external_id(key: Column, settings: Settings) -> Column:
    """Replace the store's scheme with the base URL. Keys in other schemes are unchanged; unroutable keys yield null."""
    public_url = F.concat(
        base_url(key, settings), F.substr(key, F.lit(len(names().key_prefix) + 1))
    )
    return F.when(in_domain(key), public_url).when(is_routable(key, settings), key)


def storage_path(key: Column) -> Column:
    """Build the resource's path relative to a data root: three levels from the key's CRC-32, then its MD5."""
    checksum = F.format_string("%x", F.crc32(key.cast("binary")))
    levels = [
        F.nullif(F.substring(checksum, start, 2), F.lit("")) for start in (1, 3, 5)
    ]
    return F.concat_ws("/", *levels, F.md5(key.cast("binary")))


def storage_dir(key: Column, settings: Settings) -> Column:
    """Return the resource's directory in the file store, or null if the key is not routable."""
    return F.concat(data_root(key, settings), F.lit("/"), storage_path(key))


def _lookup_by_partition(key: Column, values_by_partition: Mapping[str, str]) -> Column:
    pairs = [
        F.lit(text)
        for name, value in values_by_partition.items()
        if name
        for text in (name, value)
    ]
    return F.try_element_at(
        F.create_map(*pairs).cast("map<string,string>"), partition_or_empty(key)
    )
