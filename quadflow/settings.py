"""Application settings: partitions, debounce interval, brokers and vocabulary."""

import re
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import wraps
from typing import ParamSpec, TypeVar

from quadflow.vocabulary import Vocabulary, names, using

# Property names and the default debounce interval.
STORE_PREFIX = "store."
PARTITION_PREFIX = f"{STORE_PREFIX}partitions."
DATA_SUFFIX = ".data"
BASE_URL_SUFFIX = ".baseUrl"
INTERVAL_SETTING = f"{STORE_PREFIX}aggregateSeconds"
BROKERS_SETTING = "kafka.bootstrapServers"
TOPIC_PREFIX = "kafka.topics."
VOCABULARY_PREFIX = "vocabulary."
DEFAULT_INTERVAL = 1

UNNAMED_PARTITION_SETTINGS = tuple(
    PARTITION_PREFIX[:-1] + suffix for suffix in (DATA_SUFFIX, BASE_URL_SUFFIX)
)
INTEGER_PATTERN = "[+-]?[0-9]+"

_Parameters = ParamSpec("_Parameters")
_Result = TypeVar("_Result")


class SettingsError(ValueError):
    """Raised when the application settings are invalid."""


@dataclass(frozen=True)
class Partition:
    """The storage location and public base URL of a partition's resources."""

    data_root: str
    base_url: str


@dataclass(frozen=True)
class Settings:
    """Settings parsed from a properties file.

    `partitions` only includes partitions with both a data root and a base URL. `topic_names` holds overrides for
    topic names on the brokers. The vocabulary's scheme may be used in place of the `store.` property prefix.
    """

    partitions: Mapping[str, Partition]
    aggregate_seconds: int = DEFAULT_INTERVAL
    brokers: str | None = None
    topic_names: Mapping[str, str] = field(default_factory=dict)
    vocabulary: Vocabulary = field(default_factory=names)
    problems: tuple[str, ...] = ()

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> "Settings":
        """Parse properties, collecting validation errors in `problems` so that reports still run on an invalid file."""
        overrides = _get_prefixed_properties(properties, VOCABULARY_PREFIX)
        known_fields = asdict(names()).keys()
        vocabulary = replace(
            names(),
            **{name: overrides[name] for name in overrides.keys() & known_fields},
        )
        scheme_properties = _get_prefixed_properties(
            properties, f"{vocabulary.scheme}."
        )
        properties = {
            **properties,
            **{STORE_PREFIX + name: value for name, value in scheme_properties.items()},
        }

        roots = _get_partition_properties(properties, DATA_SUFFIX)
        urls = _get_partition_properties(properties, BASE_URL_SUFFIX)
        interval = _parse_long(properties.get(INTERVAL_SETTING, str(DEFAULT_INTERVAL)))

        problems = [
            f"{name} names no partition"
            for name in UNNAMED_PARTITION_SETTINGS
            if name in properties
        ]
        problems += [
            f"{VOCABULARY_PREFIX}{name} is unknown"
            for name in sorted(overrides.keys() - known_fields)
        ]
        if interval is None:
            problems.append(
                f"{INTERVAL_SETTING} is not a whole number: {properties[INTERVAL_SETTING]!r}"
            )
        if incomplete_partitions := sorted(roots.keys() ^ urls.keys()):
            problems.append(
                f"partitions lack a data root or a base URL: {', '.join(incomplete_partitions)}"
            )

        return cls(
            partitions={
                name: Partition(roots[name], urls[name])
                for name in sorted(roots.keys() & urls.keys())
            },
            aggregate_seconds=DEFAULT_INTERVAL if interval is None else interval,
            brokers=properties.get(BROKERS_SETTING),
            topic_names=_get_prefixed_properties(properties, TOPIC_PREFIX),
            vocabulary=vocabulary,
            problems=tuple(problems),
        )

    def require_valid(self) -> "Settings":
        """Return the settings, or raise `SettingsError` if they are invalid. Jobs call this before any write."""
        if self.problems:
            raise SettingsError("; ".join(self.problems))
        return self

    @property
    def debounces(self) -> bool:
        """Whether debouncing is enabled. An interval of zero or less disables it."""
        return self.aggregate_seconds > 0


def in_own_vocabulary(
    function: Callable[_Parameters, _Result],
) -> Callable[_Parameters, _Result]:
    """Decorate a function so that the vocabulary of its `Settings` argument is active during the call."""

    @wraps(function)
    def wrapper(*args: _Parameters.args, **kwargs: _Parameters.kwargs) -> _Result:
        settings = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, Settings)
        )
        with using(settings.vocabulary):
            return function(*args, **kwargs)

    return wrapper


def _get_prefixed_properties(
    properties: Mapping[str, str], prefix: str
) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in properties.items()
        if name.startswith(prefix)
    }


def _get_partition_properties(
    properties: Mapping[str, str], suffix: str
) -> dict[str, str]:
    return {
        name.removeprefix(PARTITION_PREFIX).removesuffix(suffix): value
        for name, value in properties.items()
        if name.startswith(PARTITION_PREFIX)
        and name.endswith(suffix)
        and name not in UNNAMED_PARTITION_SETTINGS
    }


def _parse_long(text: str) -> int | None:
    if re.fullmatch(INTEGER_PATTERN, text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None
