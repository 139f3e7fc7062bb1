"""Document encoding with a pretrained tokenizer in the `tokenizers` library format."""

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from quadflow.llm import ragged
from quadflow.llm.texts import WordCache, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_PER_CALL = 512
_SEPARATORS = b" \n.,"
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_ENDS_SPACE = np.isin(
    np.arange(256),
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()],
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file from the driver. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text("utf-8"))


class Encoder:
    """Caching encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer never merges a word with the whitespace, period or comma after it, so texts are split there
    and each distinct piece is encoded once. With any other tokenizer, each text is a single piece.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._can_be_cut = _can_be_cut(tokenizer)
        self._ids = WordCache(partial(_encode, tokenizer, with_spans=False))
        self._spans = WordCache(partial(_encode, tokenizer, with_spans=True))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets."""
        pieces, text_offsets = self._pieces(texts)
        ids, piece_offsets = ragged.flatten(self._ids(pieces))
        return ids.to_numpy(), piece_offsets[text_offsets]

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token starts and ends, in code points of the concatenated texts, and the per-text offsets."""
        pieces, text_offsets = self._pieces(texts)
        bounds, bound_offsets = ragged.flatten(self._spans(pieces))
        piece_starts = ragged.lengths_to_offsets(pc.utf8_length(pieces).to_numpy())[:-1]
        shifts = np.repeat(piece_starts, np.diff(bound_offsets) // 2)
        bounds = bounds.to_numpy()
        return (
            shifts + bounds[0::2],
            shifts + bounds[1::2],
            bound_offsets[text_offsets] // 2,
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content, offsets = utf8_bytes(texts)
        is_split = np.zeros(len(content) + 1, dtype=bool)
        if self._can_be_cut:
            is_split[_find_safe_split_points(content)] = True
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
        )
        return pieces, np.searchsorted(splits, offsets)


def _encode(tokenizer: Tokenizer, pieces: pa.Array, with_spans: bool) -> pa.ListArray:
    """Return each piece's token ids, or its interleaved token starts and ends if `with_spans` is set."""
    values = [np.empty(0, np.uint32)]
    counts = [np.empty(0, np.int64)]
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = (
            pieces[start : start + _PIECES_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        values.append(
            np.fromiter(
                chain.from_iterable(encoding.offsets) if with_spans else encoding.ids,
                np.uint32,
            )
        )
        counts.append(
            np.bincount(np.fromiter(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return ragged.to_list_array(
        np.concatenate(values),
        ragged.lengths_to_offsets(np.concatenate(counts) * (1 + with_spans)),
    )


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Find byte offsets before a whitespace run, between a word and its `.` or `,`, and after a single newline."""
    candidates = np.flatnonzero(content[1:-1] <= max(_SEPARATORS)) + 1
    prev_byte = content[candidates - 1]
    curr_byte = content[candidates]
    next_byte = content[candidates + 1]
    starts_whitespace = (
        (curr_byte == ord(" ")) | (curr_byte == ord("\n"))
    ) & ~_ENDS_SPACE[prev_byte]
    ends_word = ((curr_byte == ord(".")) | (curr_byte == ord(","))) & _IS_LETTER[
        prev_byte
    ]
    is_single_newline = (
        starts_whitespace & (curr_byte == ord("\n")) & _IS_LETTER[next_byte]
    )
    return np.concatenate(
        [candidates[starts_whitespace | ends_word], candidates[is_single_newline] + 1]
    )


def _can_be_cut(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip
            or token.rstrip
            or set(_SEPARATORS) & set(token.content.encode())
            for token in added
        )
    )
