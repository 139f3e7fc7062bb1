"""Vectorized character, word and n-gram operations on batches of texts, stored as flat arrays with offsets."""

import unicodedata
from collections.abc import Callable, Iterable
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quadflow.llm import ragged

_MEMO_BYTES = 24 * 1024 * 1024
# SplitMix64 constants.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class CharacterClass(IntEnum):
    """Coarse character categories."""

    LETTER, CAPITAL, DIGIT, SPACE, STOP, PUNCTUATION, SYMBOL = range(7)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the per-text offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and the per-text offsets."""
    points = np.frombuffer(
        str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def character_classes(points: np.ndarray) -> np.ndarray:
    """Return the `CharacterClass` of each code point. Those outside the Basic Multilingual Plane count as symbols."""
    return _build_class_table().take(points, mode="clip")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words and the per-text offsets."""
    words, offsets = ragged.flatten(pc.ascii_split_whitespace(texts))
    is_word = pc.not_equal(words, "")
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    return words.filter(is_word), offsets - np.searchsorted(empty_indices, offsets)


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(string.encode()) for string in strings), np.uint64
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Apply `hash_strings` to an Arrow array, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding the end."""
    padded = np.concatenate(
        [values.astype(np.uint64, copy=False), np.zeros(width, np.uint64)]
    )
    hashes = np.full(len(values), width, np.uint64)
    for shift in range(width):
        hashes *= _GOLDEN
        hashes += padded[shift : shift + len(values)]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


class WordCache:
    """Memoizes an expensive function per distinct word. The cache is cleared when it exceeds its size limit."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._forget()
        encoded = words.cast(pa.string()).dictionary_encode()
        dict_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()

        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._results = pa.concat_arrays([self._results, self._function(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._results.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._results = self._function(self._words)


@cache
def _build_class_table() -> np.ndarray:
    def classify(character: str) -> CharacterClass:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return (
                CharacterClass.CAPITAL
                if category in ("Lu", "Lt")
                else CharacterClass.LETTER
            )
        if category == "Nd":
            return CharacterClass.DIGIT
        if character.isspace():
            return CharacterClass.SPACE
        if character in ".!?。！？":
            return CharacterClass.STOP
        is_punctuation = character in ",;:'\"、，" or category in (
            "Pd",
            "Ps",
            "Pe",
            "Pi",
            "Pf",
        )
        return CharacterClass.PUNCTUATION if is_punctuation else CharacterClass.SYMBOL

    return np.array([classify(chr(point)) for point in range(0x10000)], np.uint8)
