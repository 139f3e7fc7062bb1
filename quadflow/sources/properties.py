"""Read and write the Java properties files that store the application's settings."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from quadflow.settings import Settings
from quadflow.sources import files


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Read and validate a properties file. Raises `FileNotFoundError` or `SettingsError`."""
    return Settings.from_properties(read_properties(spark, path)).require_valid()


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """Parse a properties file into a dict using `java.util.Properties`."""
    properties = spark._jvm.java.util.Properties()
    properties.load(
        spark._jvm.java.io.ByteArrayInputStream(files.read_bytes(spark, path))
    )
    return dict(properties)


def write_properties(
    spark: SparkSession, path: str, properties: Mapping[str, str]
) -> None:
    """Write a new properties file, escaping keys and values so that they round-trip exactly."""
    lines = [
        f"{_escape(key)} = {_escape(value)}\n"
        for key, value in sorted(properties.items())
    ]
    files.create(spark, path, "".join(lines).encode("ascii"))


def _escape(text: str) -> str:
    escaped = re.sub(r"[\\ =:#!]", r"\\\g<0>", text)
    return re.sub(
        r"[^ -~]",
        lambda m: "\\u" + m[0].encode("utf-16-be").hex(" ", 2).replace(" ", "\\u"),
        escaped,
    )
