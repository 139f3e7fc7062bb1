"""Detect and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Strict regex patterns match the standard formats. A character-level BiLSTM-CRF also runs on every text to catch what
they miss, such as `ann [at] example.org` or a phone number without its country code. It is trained on labelled spans,
which may come from the patterns, augmented with alternative formats and contexts.
"""

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quadflow.llm import ragged
from quadflow.llm.fitting import SampleLimits
from quadflow.llm.pii_formats import (
    KINDS,
    Span,
    generate_non_pii_number,
    is_plausible,
    augment_value,
    find_strict_spans,
)
from quadflow.llm.rows import unwrap_rows, wrap_rows
from quadflow.llm.span_tagger import PADDING, SpanTagger, to_symbols
from quadflow.llm.tasks import map_texts

# Every strict pattern requires one of these characters.
_PII_HINT_PATTERN = "[0-9@]"
_WINDOWS_PER_STEP, _WINDOW_LENGTH = 32, 80
_SPANS_SCHEMA = "array<struct<kind:string, start:long, end:long, strict:boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "strict": pa.bool_()}
)


def fit_tagger(
    documents: DataFrame,
    spans: Column | None = None,
    sample_limits: SampleLimits = SampleLimits(),
    steps: int = 900,
) -> SpanTagger:
    """Train a tagger on a sample bounded by `sample_limits`, in which half the texts contain a digit or an at sign.

    `spans` holds each text's labelled spans (`kind`, `start`, `end`) and defaults to the strict pattern matches. Spans
    that are out of bounds or of an unknown kind are ignored. With no labelled spans, the tagger predicts nothing.
    """
    text = F.make_valid_utf8("text")
    span_cols = [] if spans is None else [spans.alias("spans")]
    sample = sample_limits.draw(
        documents.select(
            text.alias("text"), text.rlike(_PII_HINT_PATTERN).alias("label"), *span_cols
        )
    )
    examples = _TrainingExamples(
        [
            (
                row.text,
                _get_labelled_spans(row) if span_cols else find_strict_spans(row.text),
            )
            for row in sample
        ]
    )
    tagger = SpanTagger.untrained(len(KINDS))
    if examples.values:
        tagger.train(examples.next_batch, steps)
    return tagger


def detect_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a `spans` column: `kind`, `start` and exclusive `end` in code points, and a `strict` flag for regex matches.

    Spans are sorted by start, then by `KINDS` order. All strict spans are kept, along with any from `predict_spans`
    that do not overlap them. Null or empty text has no spans. Detection uses only `text`, so null or duplicate ids have
    no effect, and empty input produces empty output. Other columns are preserved; an existing `spans` is overwritten.
    """
    detected = map_texts(lambda: partial(_detect_batch, tagger), _SPANS_SCHEMA, "text")
    return unwrap_rows(
        wrap_rows(documents, detected.alias("found")), spans=F.col("found")
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with its kind in brackets. Overlapping spans are merged, and null text stays null."""
    return F.when(
        F.isnotnull(text),
        map_texts(lambda: _redact_batch, "string", text, F.coalesce(spans, F.array())),
    )


def predict_spans(tagger: SpanTagger, texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (text index, span) for each prediction that is plausible for its kind once aligned to word boundaries."""
    for text_idx, predictions in groupby(
        tagger.spans(texts), key=lambda prediction: prediction[0]
    ):
        text, prev_end = texts[text_idx].as_py(), 0
        for _, kind, start, end in predictions:
            span_text = text[start:end]
            start, end = end - len(span_text.lstrip()), start + len(span_text.rstrip())
            if not prev_end <= start < end:
                continue
            while start > 0 and text[start - 1 : start + 1].isalnum():
                start -= 1
            while text[end : end + 1].isalnum():
                end += 1
            if is_plausible(KINDS[kind], text[start:end]):
                yield text_idx, Span(KINDS[kind], start, end)
            prev_end = end


def _detect_batch(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    detected: list[list[tuple]] = [[] for _ in texts]
    offsets = ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    strict_masks = np.split(np.zeros(offsets[-1], dtype=bool), offsets[1:-1])
    for text_idx in np.flatnonzero(
        pc.match_substring_regex(texts, _PII_HINT_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        for span in find_strict_spans(texts[text_idx].as_py()):
            detected[text_idx].append((*span, True))
            strict_masks[text_idx][span.start : span.end] = True
    for text_idx, span in predict_spans(tagger, texts):
        if not strict_masks[text_idx][span.start : span.end].any():
            detected[text_idx].append((*span, False))
    sorted_spans = [
        sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for spans in detected
    ]
    return pa.array(sorted_spans, pa.list_(_SPAN_TYPE))


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts.append(f"{text[cursor : span['start']]}[{span['kind']}]")
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    return pa.array(map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string())


def _get_labelled_spans(row: Row) -> list[Span]:
    spans = [
        Span(span.kind, span.start, span.end)
        for span in row.spans or []
        if span and span.kind in KINDS
    ]
    return [
        span
        for span in spans
        if None not in span and 0 <= span.start < span.end <= len(row.text)
    ]


class _TrainingExamples:
    """Sample random labelled text windows, augmenting most with an inserted PII value or non-PII number."""

    def __init__(self, labelled_texts: list[tuple[str, list[Span]]]):
        padding = chr(PADDING) * (_WINDOW_LENGTH // 4)
        self._text = "".join(padding + text for text, _ in labelled_texts) + padding * 4
        self._labels = np.zeros(len(self._text), np.int8)
        self._telling = np.fromiter(
            (
                match.start()
                for match in re.finditer(f"{_PII_HINT_PATTERN}+", self._text)
            ),
            np.int64,
        )
        self._dice = random.Random(0)
        self.values: dict[str, list[str]] = defaultdict(list)
        offset = len(padding)
        for text, spans in labelled_texts:
            for kind, start, end in spans:
                self._labels[offset + start : offset + end] = _span_labels(
                    kind, end - start
                )
                self.values[kind].append(text[start:end])
            offset += len(text) + len(padding)

    def next_batch(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and labels for a new batch of windows."""
        texts, labels = zip(*[self._window() for _ in range(_WINDOWS_PER_STEP)])
        return to_symbols(pa.array(texts))[0].reshape(len(texts), -1), np.stack(labels)

    def _window(self) -> tuple[str, np.ndarray]:
        rng = self._dice
        max_start = len(self._text) - _WINDOW_LENGTH
        start = rng.randint(0, max_start)
        if len(self._telling) and rng.random() < 0.2:
            start = min(
                max(
                    0,
                    rng.choice(self._telling) - rng.randrange(24, _WINDOW_LENGTH - 24),
                ),
                max_start,
            )
        text = self._text[start : start + _WINDOW_LENGTH]
        labels = self._labels[start : start + _WINDOW_LENGTH]
        if labels.any() or rng.random() < 0.15:
            return text, labels

        value, value_labels = self._value()
        # Train on adjacent values too: the strict patterns treat two adjacent numbers as one and miss both.
        if rng.random() < 0.25:
            second_value, second_labels = self._value()
            value = f"{value} {second_value}"
            value_labels = np.concatenate([value_labels, [0], second_labels])
        prefix, suffix = rng.choice(
            ["  ", "  ", "  ", " .", " ,", "\n\n", " \n", "()", "<>", '""', ": "]
        )
        position = rng.randint(0, max(0, _WINDOW_LENGTH - len(value) - 4))
        text = f"{text[:position]}{prefix}{value}{suffix}{' ' * (suffix != ' ')}{text[position:]}"
        return (
            text[:_WINDOW_LENGTH],
            np.pad(value_labels, (position + 1, _WINDOW_LENGTH))[:_WINDOW_LENGTH],
        )

    def _value(self) -> tuple[str, np.ndarray]:
        rng = self._dice
        if not (kind := rng.choice([*self.values, None])):
            value = generate_non_pii_number(rng)
            return value, np.zeros(len(value), np.int8)
        value = rng.choice(self.values[kind])
        value = augment_value(kind, value, rng) if rng.random() < 0.7 else value
        return value, _span_labels(kind, len(value))


def _span_labels(kind: str, length: int) -> np.ndarray:
    labels = np.full(length, 2 * KINDS.index(kind) + 2, np.int8)
    labels[0] -= 1
    return labels
