"""Tests that the encoder's output exactly matches running the tokenizer on full texts."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quadflow.llm import texts as text_arrays
from quadflow.llm.tokenization import DEFAULT_TOKENIZER, Encoder

FRAGMENTS = [
    *"\n \n\t\r\x1c\x85\xa0 　",
    " ",
    " ",
    *"a It 's ' é à 12 . , ! 日本 🙂 \x00 <|endoftext|>".split(),
]


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_ids_and_spans_match_full_text_tokenization(file, monkeypatch):
    monkeypatch.setattr(text_arrays, "_MEMO_BYTES", 100_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    for _ in range(5):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(400)
        ]
        expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
        sliced = pa.array(["before", *texts])[1:]

        ids, offsets = encoder.ids(sliced)
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]

        starts, ends, _ = encoder.spans(sliced)
        text_offsets = np.cumsum([0, *map(len, texts)])
        spans = [
            (offset + start, offset + end)
            for offset, encoding in zip(text_offsets, expected)
            for start, end in encoding.offsets
        ]
        assert list(zip(starts, ends)) == spans
