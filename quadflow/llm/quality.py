"""Document quality scoring, defined as the expected fraction of a text that is in good lines.

A linear-chain conditional random field (CRF) labels each line as good or bad, using features of the line and its two
neighbours. Only document-level labels are available, and bad documents also contain good lines, so line labels are
treated as latent: the CRF is trained so that its length-weighted marginals predict the document label.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.llm import crf, ragged
from quadflow.llm.fitting import SampleLimits, optimize_adam
from quadflow.llm.rows import unwrap_rows, wrap_rows
from quadflow.llm.tasks import SLICE_BYTES, map_texts
from quadflow.llm.texts import (
    CharacterClass,
    character_classes,
    code_points,
    hash_windows,
    split_words,
)

DEFAULT_QUALITY_THRESHOLD = 0.7

_SHORT_WORD_BYTES = 3
_FINITE_DIFFERENCE_STEP = 1e-4


class _LineFeatures(NamedTuple):
    """Per-line `features`, each line's fraction of its text (`shares`), and the line `offsets` of each text."""

    features: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Line-level CRF. `weights` has one column each for the features of the previous, current and next line."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def inputs(self, lines: _LineFeatures) -> np.ndarray:
        """Return the standardised features plus a bias column, which also indicates whether a line has a neighbour."""
        return np.column_stack(
            [(lines.features - self.center) / self.scale, np.ones(len(lines.features))]
        )

    def posterior(
        self,
        inputs: np.ndarray,
        offsets: np.ndarray,
        perturbation: np.ndarray | float = 0.0,
    ) -> crf.Posterior:
        """Compute the posterior over bad (0) and good (1), adding `perturbation` to each line's score for good."""
        prev_scores, current_scores, next_scores = (inputs @ self.weights).T
        good_scores = (
            current_scores
            + _shift(prev_scores, offsets, 1)
            + _shift(next_scores, offsets, -1)
            + perturbation
        )
        return crf.forward_backward(
            np.column_stack([np.zeros_like(good_scores), good_scores]),
            self.transitions,
            offsets,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    steps: int = 120,
) -> QualityModel:
    """Fit the model on a bounded sample of labelled documents.

    `labels` maps `doc_id` to a `quality` of 1 (good) or 0 (bad); other values are ignored. With no labels, the model
    scores every text 0.5.
    """
    valid_labels = labels.where("quality IN (0, 1)").select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    # Sample the labels before fetching their texts, so the join broadcasts at most `sample_limits.rows` ids.
    label_rows = sample_limits.draw(valid_labels.withColumn("text", F.lit("")))
    sampled_labels = documents.sparkSession.createDataFrame(
        [row[:2] for row in label_rows], valid_labels.schema
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    train_rows = sample_limits.draw(
        documents.select("doc_id", text)
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )

    lines = _extract_line_features(pa.array([row.text for row in train_rows] or [""]))
    weights = np.zeros((lines.features.shape[1] + 1, 3))
    model = QualityModel(
        lines.features.mean(axis=0),
        lines.features.std(axis=0) + 0.05,
        weights,
        np.eye(2),
    )
    if train_rows:
        gradient_fn = partial(
            _compute_gradients,
            model,
            lines,
            model.inputs(lines),
            np.array([row.label for row in train_rows]),
        )
        optimize_adam([model.weights, model.transitions], gradient_fn, steps, rate=0.1)
    return model


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least `threshold`) and per-line `line_scores`.

    Lines are split on LF and weighted by their length in code points plus one. Null or empty text counts as one empty
    line. Scores depend only on `text`, so identical texts score the same and null or duplicate ids have no effect.
    Empty input returns no rows. Existing columns are preserved unless an output column has the same name.
    """
    result_schema = "struct<score:double, lines:array<float>>"
    scores = map_texts(
        lambda: partial(_score_batch, model),
        result_schema,
        "text",
        slice_bytes=SLICE_BYTES // 2,
    )
    return unwrap_rows(
        wrap_rows(documents, scores.alias("judged")),
        score=F.col("judged.score"),
        predicted=(F.col("judged.score") >= threshold).cast("int"),
        line_scores=F.col("judged.lines"),
    )


def _score_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    lines = _extract_line_features(texts)
    good_probs = model.posterior(model.inputs(lines), lines.offsets).marginals[:, 1]
    scores = ragged.segment_sums(good_probs * lines.shares, lines.offsets).round(6)
    return ragged.to_struct_array(
        score=scores,
        lines=ragged.to_list_array(good_probs.astype(np.float32), lines.offsets),
    )


def _compute_gradients(
    model: QualityModel, lines: _LineFeatures, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the document-level cross-entropy loss.

    For a loss on marginals, the derivative is the change in the posterior when the scores are perturbed along the loss
    gradient (Domke, "Implicit differentiation by perturbation", 2010), so a second forward-backward pass computes it.
    """
    posterior = model.posterior(inputs, lines.offsets)
    scores = ragged.segment_sums(
        posterior.marginals[:, 1] * lines.shares, lines.offsets
    )
    # Smooth the likelihood so that a mislabelled document cannot dominate the gradient.
    grad_scores = (1 - 2 * labels) / (np.where(labels, scores, 1 - scores) + 0.05)
    perturbed = model.posterior(
        inputs,
        lines.offsets,
        _FINITE_DIFFERENCE_STEP
        * grad_scores[ragged.parent_indices(lines.offsets)]
        * lines.shares,
    )

    normalizer = _FINITE_DIFFERENCE_STEP * len(labels)
    grad_good = (perturbed.marginals[:, 1] - posterior.marginals[:, 1]) / normalizer
    grad_context = np.column_stack(
        [
            _shift(grad_good, lines.offsets, -1),
            grad_good,
            _shift(grad_good, lines.offsets, 1),
        ]
    )
    grad_transitions = (perturbed.transitions - posterior.transitions) / normalizer
    return [
        inputs.T @ grad_context + 1e-3 * model.weights,
        grad_transitions + 1e-3 * model.transitions,
    ]


def _shift(values: np.ndarray, offsets: np.ndarray, lines: int) -> np.ndarray:
    """Shift values to the next (1) or previous (-1) line, filling with zero at text boundaries."""
    shifted = np.roll(values, lines)
    shifted[offsets[:-1] if lines > 0 else offsets[1:] - 1] = 0
    return shifted


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    lines, offsets = ragged.flatten(pc.split_pattern(texts, "\n"))
    weights = pc.utf8_length(lines).to_numpy() + 1.0
    text_indices = ragged.parent_indices(offsets)
    trimmed = pc.ascii_trim_whitespace(lines)
    features = np.column_stack(
        [
            *_extract_character_features(trimmed),
            *_extract_word_features(trimmed, offsets),
        ]
    )
    return _LineFeatures(
        features, weights / ragged.segment_sums(weights, offsets)[text_indices], offsets
    )


def _extract_character_features(lines: pa.Array) -> list[np.ndarray]:
    """Extract line length, sentence start and end flags, and character class ratios with their square roots."""
    codepoints, offsets = code_points(lines)
    lengths = np.diff(offsets)
    classes = character_classes(codepoints)
    counted_classes = [
        char_class
        for char_class in CharacterClass
        if char_class != CharacterClass.LETTER
    ]
    ratios = [
        np.diff(np.searchsorted(np.flatnonzero(classes == char_class), offsets))
        / lengths.clip(1)
        for char_class in counted_classes
    ]
    padded = np.append(classes, np.uint8(CharacterClass.SPACE))
    starts_with_capital = padded[offsets[:-1]] == CharacterClass.CAPITAL
    ends_with_stop = padded[offsets[1:] - 1] == CharacterClass.STOP
    return [
        np.log1p(lengths),
        lengths == 0,
        starts_with_capital & (lengths > 0),
        ends_with_stop & (lengths > 0),
        *ratios,
        *np.sqrt(ratios),
    ]


def _extract_word_features(
    lines: pa.Array, text_offsets: np.ndarray
) -> list[np.ndarray]:
    """Extract word lengths and how often words repeat the previous word, or an earlier word or trigram of the text."""
    words, offsets = split_words(lines)
    byte_lengths = pc.binary_length(words).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_indices = ragged.parent_indices(offsets[text_offsets])
    text_word_keys = text_indices << 32 | word_ids
    features = [
        np.log1p(byte_lengths),
        byte_lengths <= _SHORT_WORD_BYTES,
        np.diff(text_word_keys, prepend=-1) == 0,
        pd.Index(text_word_keys).duplicated(),
        pd.Index(hash_windows(text_word_keys + 1, 3)).duplicated(),
    ]
    return [
        ragged.segment_sums(feature, offsets) / np.diff(offsets).clip(1)
        for feature in features
    ]
