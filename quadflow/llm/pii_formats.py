"""PII formats: strict regex patterns, alternative formats for augmentation, and validation of tagger predictions."""

import random
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

# Matches are leftmost and non-overlapping. (*SKIP) only avoids retrying a failed match within the same character run.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Allowed digit counts for strict and loose validation.
_STRICT_DIGITS = {"card": range(14, 20), "phone": range(10, 16)}
_LOOSE_DIGITS = {"card": range(13, 20), "phone": range(9, 16)}

# Common obfuscations of the at sign and the dot, used to keep an address from being scraped or clicked.
_AT_SIGNS = ("@", " at ", " [at] ", "[at]", " (at) ", "(at)", " @ ")
_DOTS = (".", " dot ", " [dot] ", "[dot]", "(dot)", "[.]", "(.)")
_MAIL_HOSTS = (
    "example.com",
    "mail.example.org",
    "example.net",
    "cs.example.edu",
    "post.example",
    "web.test",
)
# Number layouts, where # is a digit. The non-PII layouts are dates, times, amounts, versions and order numbers.
_CARD_LAYOUTS = (
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "#### ###### #####",
    "#" * 16,
)
_PHONE_LAYOUTS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# ### ### ####",
    "+## ## #### ####",
)
_NON_PII_LAYOUTS = (
    *"#### ####-##-## ##.##.#### ##:##:## #,###,###.## ##% #.##.# ##########".split(),
    "# ## #",
)


class Span(NamedTuple):
    """A PII span of the given `kind`, with `start` and exclusive `end` offsets in code points."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return the strict pattern matches that pass validation for their kind. Spans of different kinds may overlap."""
    kinds = KINDS if "@" in text else KINDS[1:]
    matches = [
        (kind, match) for kind in kinds for match in _PATTERNS[kind].finditer(text)
    ]
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _is_valid_value(kind, match[0], _STRICT_DIGITS)
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether `value` could be PII of this kind, allowing for obfuscated and alternative formats."""
    # A bare "at" before a host name is ordinary prose.
    if " at " in value.lower() and " dot " not in value.lower():
        return False
    for canonical, spellings in (("@", _AT_SIGNS), (".", _DOTS)):
        value = regex.sub(
            r"\L<spellings>",
            canonical,
            value,
            flags=regex.IGNORECASE,
            spellings=spellings,
        )
    if kind in _LOOSE_DIGITS:
        return not any(map(str.isalpha, value)) and _is_valid_value(
            kind, value, _LOOSE_DIGITS
        )
    return bool(_PATTERNS[kind].fullmatch(value)) and _is_valid_value(
        kind, value, _LOOSE_DIGITS
    )


def augment_value(kind: str, value: str, rng: random.Random) -> str:
    """Return a random variant of a labelled value, usually in a format that the strict patterns miss."""
    if kind == "email":
        local_part, _, host = value.partition("@")
        stem = local_part.partition(".")[0]
        at = rng.choice(_AT_SIGNS)
        local_part = rng.choice(
            [local_part, stem, f"{stem[:3]}{rng.choice('._')}{stem}"]
        )
        dot = " dot " if at == " at " else rng.choice([".", rng.choice(_DOTS)])
        return local_part + at + rng.choice([host, *_MAIL_HOSTS]).replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice(_DOTS))
    return _fill_layout(
        rng.choice(_CARD_LAYOUTS if kind == "card" else _PHONE_LAYOUTS), rng
    )


def generate_non_pii_number(rng: random.Random) -> str:
    """Generate a random non-PII number to use as a negative example."""
    return _fill_layout(rng.choice(_NON_PII_LAYOUTS), rng)


def _fill_layout(layout: str, rng: random.Random) -> str:
    return "".join(
        str(rng.randrange(10)) if character == "#" else character
        for character in layout
    )


def _is_valid_value(kind: str, value: str, digit_counts: dict[str, range]) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
            for octet in value.split(".")
        )
    digits = [int(character) for character in reversed(value) if character.isdecimal()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return len(digits) in digit_counts[kind] and (kind == "phone" or luhn_sum % 10 == 0)
