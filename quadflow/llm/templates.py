"""Convert texts to templates of normalised words, with typed placeholders for numbers, names and units."""

import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from quadflow.llm import ragged
from quadflow.llm.bloom import BloomFilter
from quadflow.llm.texts import WordCache, hash_strings, hash_windows, mix64, split_words

# English number words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
)
# Units of length, mass, volume, time, speed, temperature, money and proportion. Plurals with a trailing "s" also match.
UNITS = frozenset(
    """mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet
    yard mile mg kg gram kilogram ton tonne oz ounce lb pound ml liter litre cup pint quart gallon second minute hour
    day week month year mph kph ° degree celsius fahrenheit $ € £ ¥ cent dollar euro yen rupee % percent""".split()
)
# English words that are capitalised at the start of a sentence but are not names.
SENTENCE_STARTERS = frozenset(
    """a an the this that these those each every all some it they we you there if when then after before how what which
    who why where in on at of for to from with by and but or is are was were do does did find calculate""".split()
)
# Gendered pronouns can change when a name is substituted, so they are all normalised to the same token.
PRONOUNS = frozenset("he she him her his hers himself herself".split())

WINDOWS_SCHEMA = "array<struct<hash:long, position:long, text_tokens:long, values:array<long>, slots:array<byte>>>"

_TOKEN = regex.compile(
    r"\d+(?:[.,/:]\d+)*+|[\p{Han}\p{Hiragana}\p{Katakana}$€£¥%°]|\p{L}[\p{L}\p{M}]*"
)


class Slot(IntEnum):
    """The type of a template token: either a literal or a typed placeholder."""

    LITERAL, NUMBER, NAME, UNIT = range(4)


class _Tokens(NamedTuple):
    """Case-folded token hashes (`values`), token types (`slots`), and the token `offsets` of each text."""

    values: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the literal and template hashes of the window starting at each token."""
        placeholders = mix64(np.arange(len(Slot)))[self.slots]
        return hash_windows(self.values, width), hash_windows(
            np.where(self.slots, placeholders, self.values), width
        )

    def windows(
        self, candidates: Sequence[tuple[np.ndarray, np.ndarray, int]]
    ) -> pa.Array:
        """Build each text's window list from (starts, hashes, width) tuples, dropping windows that run past its end."""
        starts, hashes = (
            np.concatenate([group[field] for group in candidates]) for field in (0, 1)
        )
        widths = np.concatenate(
            [np.full(len(group_starts), width) for group_starts, _, width in candidates]
        )
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        order = np.argsort(starts, kind="stable")
        order = order[(starts + widths <= self.offsets[text_indices + 1])[order]]
        token_indices = ragged.ranges(starts[order], widths[order])
        token_offsets = ragged.lengths_to_offsets(widths[order])
        windows = ragged.to_struct_array(
            hash=hashes[order].view(np.int64),
            position=(starts - self.offsets[text_indices])[order],
            text_tokens=np.diff(self.offsets)[text_indices[order]],
            values=ragged.to_list_array(
                self.values[token_indices].view(np.int64), token_offsets
            ),
            slots=ragged.to_list_array(self.slots[token_indices], token_offsets),
        )
        return ragged.to_list_array(
            windows, np.searchsorted(starts[order], self.offsets)
        )


class Templater:
    """Converts texts to hashed token windows (`WINDOWS_SCHEMA`), ignoring case, punctuation, spacing and Unicode variants.

    Each window has a literal hash and a template hash. The literal hash still matches duplicates with different casing,
    where names cannot be distinguished from other words.
    """

    def __init__(self) -> None:
        self._memo = WordCache(_tokenize)

    def item_windows(self, widths: range, texts: pa.Array) -> pa.Array:
        """Return all windows of the largest width that fits each text. Templates must be at least half literals."""
        tokens = self._tokens(texts)
        max_widths = np.minimum(np.diff(tokens.offsets), widths[-1])[
            ragged.parent_indices(tokens.offsets)
        ]
        slot_prefix_sums = ragged.lengths_to_offsets(tokens.slots != Slot.LITERAL)
        candidates = []
        for width in widths:
            starts, (literal_hashes, template_hashes) = np.flatnonzero(
                max_widths == width
            ), tokens.window_hashes(width)
            slot_counts = (
                slot_prefix_sums.take(starts + width, mode="clip")
                - slot_prefix_sums[starts]
            )
            template_starts = starts[(slot_counts > 0) & (2 * slot_counts <= width)]
            candidates += [
                (starts, literal_hashes[starts], width),
                (template_starts, template_hashes[template_starts], width),
            ]
        return tokens.windows(candidates)

    def matching_windows(
        self, widths: Sequence[int], bloom_filter: BloomFilter, texts: pa.Array
    ) -> pa.Array:
        """Return the windows of the given widths whose hashes may be in the Bloom filter."""
        tokens, candidates = self._tokens(texts), []
        for width in widths:
            literal_hashes, template_hashes = tokens.window_hashes(width)
            starts = bloom_filter.candidates(literal_hashes)
            template_starts = bloom_filter.candidates(template_hashes)
            template_starts = template_starts[
                template_hashes[template_starts] != literal_hashes[template_starts]
            ]
            candidates += [
                (starts, literal_hashes[starts], width),
                (template_starts, template_hashes[template_starts], width),
            ]
        return tokens.windows(candidates)

    def _tokens(self, texts: pa.Array) -> _Tokens:
        words, word_offsets = split_words(texts)
        tokens, token_offsets = ragged.flatten(self._memo(words))
        return _Tokens(
            tokens.field("value").to_numpy(),
            tokens.field("slot").to_numpy(),
            token_offsets[word_offsets],
        )


def _tokenize(words: pa.Array) -> pa.Array:
    tokenized_words = [
        _TOKEN.findall(unicodedata.normalize("NFKC", word))
        for word in words.to_numpy(zero_copy_only=False)
    ]
    tokens = [token for word_tokens in tokenized_words for token in word_tokens]
    folded = [token.upper().casefold() for token in tokens]
    slots = np.fromiter(map(_classify_token, tokens, folded), np.int8)
    token_hashes = hash_strings("he" if word in PRONOUNS else word for word in folded)
    return ragged.to_list_array(
        ragged.to_struct_array(value=token_hashes, slot=slots),
        ragged.lengths_to_offsets(
            [len(word_tokens) for word_tokens in tokenized_words]
        ),
    )


def _classify_token(token: str, folded: str) -> Slot:
    if token[0].isdecimal() or folded in NUMBER_WORDS:
        return Slot.NUMBER
    if folded in UNITS or folded.removesuffix("s") in UNITS:
        return Slot.UNIT
    is_name = (
        token[0].isupper()
        and not token.isupper()
        and folded not in SENTENCE_STARTERS
        and folded not in PRONOUNS
    )
    return Slot.NAME if is_name else Slot.LITERAL
