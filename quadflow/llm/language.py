"""Word-level language identification that supports code-switching anywhere in a text.

A linear-chain conditional random field labels the words. Emission scores come from a word's affixes, character n-grams
and membership in frequent-word lexicons. Learned transitions let neighbouring words resolve ambiguous cases. The model
is trained on runs of words spliced together from documents in different languages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.llm import crf, ragged
from quadflow.llm.fitting import SampleLimits, optimize_adam
from quadflow.llm.rows import with_struct_fields
from quadflow.llm.tasks import SLICE_BYTES, map_texts
from quadflow.llm.texts import WordCache, code_points, hash_windows, split_words

UNDETERMINED = "und"

_HASHED_FEATURES = 2**15
_GRAM_WIDTHS = (1, 2, 3)
_AFFIX_WIDTHS = (1, 2, 3, 4)
_LEXICON_WORDS = 500
# A letter is included in a language's alphabet if its relative frequency exceeds this threshold.
_RARE_LETTER_SHARE = 1e-4
_CHAINS_PER_STEP = 96
_CHAIN_WORDS = 32
_MEAN_RUN_WORDS = 20
_RESULT_SCHEMA = "struct<lang_pred:string, score:double, segments:array<struct<lang:string, first_word:long, words:long>>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. `weights` has a column per language and a row per feature: hashed features, then one per lexicon.

    `alphabet` contains the code points used by any of the languages.
    """

    languages: tuple[str, ...]
    alphabet: np.ndarray
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    documents: DataFrame, limits: SampleLimits = SampleLimits(), steps: int = 150
) -> LanguageModel:
    """Fit a model on a sample of rows with non-null `lang`, bounded by `limits`. Only `text` and `lang` are read."""
    sample = limits.draw(
        documents.select(
            F.make_valid_utf8("text").alias("text"), F.col("lang").alias("label")
        )
    )
    words, offsets = split_words(pa.array([row.text for row in sample], pa.string()))
    labels, words = pa.array([row.label for row in sample], pa.string()).take(
        ragged.parent_indices(offsets)
    ), _extract_letters(words)
    labels, encoded = (
        labels.filter(pc.not_equal(words, "")),
        words.filter(pc.not_equal(words, "")).dictionary_encode(),
    )

    languages = tuple(sorted(labels.unique().to_pylist()))
    streams = [
        encoded.indices.filter(pc.equal(labels, language)).to_numpy()
        for language in languages
    ]
    lexicons = tuple(
        encoded.dictionary.take(_most_frequent_words(stream)) for stream in streams
    )
    n_languages = len(languages)
    weights = np.zeros((_HASHED_FEATURES + n_languages, n_languages), np.float32)
    transitions = np.zeros((n_languages, n_languages))
    if n_languages > 1:
        features = _extract_features(encoded.dictionary, lexicons)
        gradient_fn = partial(
            _compute_gradients,
            weights,
            transitions,
            streams,
            *features,
            np.random.default_rng(0)
        )
        optimize_adam([weights, transitions], gradient_fn, steps, rate=0.05)
    return LanguageModel(
        languages,
        _build_alphabet(encoded.dictionary, streams),
        lexicons,
        weights,
        transitions,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the language with the highest expected share of letters), `score` (that share) and `segments`.

    A segment is a run of words in one language. Words are split on ASCII whitespace and indexed from 0; words without
    letters are not labelled. A word with no letters in the model's alphabet is labelled `und` and counts towards no
    language, so text in an unknown script scores 0. Ties go to the language that sorts first.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model was trained on no
    labelled words. Predictions depend only on `text`, so null or duplicate ids have no effect. Empty input gives empty
    output. Input columns are preserved unless an output column has the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def init_task() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _identify_batch,
            broadcast_model.value,
            WordCache(partial(_score_words, broadcast_model.value)),
        )

    slice_bytes = 4 * SLICE_BYTES // (4 + len(model.languages))
    return with_struct_fields(
        documents, map_texts(init_task, _RESULT_SCHEMA, "text", slice_bytes=slice_bytes)
    )


def _extract_letters(words: pa.Array) -> pa.Array:
    """Lowercase each word and keep only its letters and marks. Words without letters become empty strings."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+$|[^\pL\pM]+", "")


def _most_frequent_words(word_ids: np.ndarray) -> np.ndarray:
    counts = np.bincount(word_ids)
    return np.argsort(-counts, kind="stable")[
        : min(_LEXICON_WORDS, np.count_nonzero(counts > 1))
    ]


def _build_alphabet(words: pa.Array, streams: list[np.ndarray]) -> np.ndarray:
    points, offsets = code_points(words)
    alphabet = np.empty(0, np.int64)
    for stream in streams:
        letter_counts = np.bincount(
            points,
            np.bincount(stream, minlength=len(words))[ragged.parent_indices(offsets)],
        )
        alphabet = np.union1d(
            alphabet,
            np.flatnonzero(letter_counts > _RARE_LETTER_SHARE * letter_counts.sum()),
        )
    return alphabet


def _extract_features(
    words: pa.Array, lexicons: tuple[pa.Array, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's feature indices (rows of the weight matrix) as a flat array with offsets."""
    points, offsets = code_points(words)
    lengths = np.diff(offsets)
    word_indices = ragged.parent_indices(offsets)
    remaining = offsets[1:][word_indices] - np.arange(len(points))
    word_features = []
    for width in sorted({*_GRAM_WIDTHS, *_AFFIX_WIDTHS}):
        # Three parts of one hash give the same letters separate n-gram, prefix and suffix features.
        hashes = (
            hash_windows(points, width).view(np.uint16).reshape(-1, 4)
            % _HASHED_FEATURES
        )
        if width in _GRAM_WIDTHS:
            word_features.append(
                (word_indices[remaining >= width], hashes[:, 0][remaining >= width])
            )
        if width in _AFFIX_WIDTHS:
            long_words = np.flatnonzero(lengths >= width)
            word_features += [
                (long_words, hashes[offsets[long_words], 1]),
                (long_words, hashes[offsets[long_words + 1] - width, 2]),
            ]
    for lexicon_index, lexicon in enumerate(lexicons):
        lexicon_hits = np.flatnonzero(
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
        )
        word_features.append(
            (lexicon_hits, np.full(len(lexicon_hits), _HASHED_FEATURES + lexicon_index))
        )
    word_ids, features = map(np.concatenate, zip(*word_features))
    return features[np.argsort(word_ids, kind="stable")], ragged.lengths_to_offsets(
        np.bincount(word_ids, minlength=len(words))
    )


def _compute_gradients(
    weights: np.ndarray,
    transitions: np.ndarray,
    streams: list[np.ndarray],
    features: np.ndarray,
    feature_offsets: np.ndarray,
    dice: np.random.Generator,
) -> list[np.ndarray]:
    """Compute gradients on a newly sampled batch of sequences that switch language after runs of random length."""
    n_words = _CHAINS_PER_STEP * _CHAIN_WORDS
    runs = []
    labels = []
    while len(labels) < n_words:
        language = dice.integers(len(streams))
        length = dice.geometric(1 / _MEAN_RUN_WORDS)
        runs.append(
            streams[language].take(
                dice.integers(len(streams[language])) + np.arange(length), mode="wrap"
            )
        )
        labels += [language] * length
    word_ids = np.concatenate(runs)[:n_words]

    counts = feature_offsets[word_ids + 1] - feature_offsets[word_ids]
    active_features = features[ragged.ranges(feature_offsets[word_ids], counts)]
    emissions = ragged.segment_sums(
        weights[active_features], ragged.lengths_to_offsets(counts)
    )
    sequence_offsets = np.arange(0, n_words + 1, _CHAIN_WORDS)
    grad_emissions, grad_transitions = crf.likelihood_gradient(
        emissions, transitions, sequence_offsets, np.array(labels[:n_words])
    )
    grad_weights = [
        np.bincount(active_features, np.repeat(column, counts), len(weights))
        for column in grad_emissions.T
    ]
    return [
        np.stack(grad_weights, axis=1) / n_words + 1e-4 * weights,
        grad_transitions / n_words,
    ]


def _score_words(model: LanguageModel, words: pa.Array) -> pa.Array:
    """Return each word's letter count (`letters`), whether any is in the alphabet (`is_known`) and language `scores`."""
    letters = _extract_letters(words)
    points, point_offsets = code_points(letters)
    is_known = ragged.segment_sums(np.isin(points, model.alphabet), point_offsets) > 0
    features, offsets = _extract_features(letters, model.lexicons)
    scores = (
        ragged.segment_sums(model.weights.take(features, axis=0), offsets)
        .astype(np.float32)
        .ravel()
    )
    score_offsets = np.arange(len(words) + 1) * len(model.languages)
    return ragged.to_struct_array(
        letters=pc.utf8_length(letters),
        is_known=is_known,
        scores=ragged.to_list_array(scores, score_offsets),
    )


def _identify_batch(
    model: LanguageModel, evidence_of: WordCache, texts: pa.Array
) -> pa.Array:
    words, word_offsets = split_words(texts)
    scored_words = evidence_of(words)
    letter_counts = scored_words.field("letters").to_numpy()
    labelled = np.flatnonzero(letter_counts if model.languages else [])
    letter_counts = letter_counts[labelled]
    offsets = np.searchsorted(labelled, word_offsets)

    # Label 0 is `und`.
    marginals = np.zeros((len(labelled), 1 + len(model.languages)))
    if len(labelled):
        emissions = (
            scored_words.field("scores")
            .flatten()
            .to_numpy()
            .reshape(len(words), -1)[labelled]
        )
        marginals[:, 1:] = crf.forward_backward(
            emissions, model.transitions, offsets
        ).marginals
    is_unknown = ~scored_words.field("is_known").to_numpy(zero_copy_only=False)[
        labelled
    ]
    marginals[is_unknown] = 0
    shares = (
        ragged.segment_sums(marginals * letter_counts[:, None], offsets)
        / ragged.segment_sums(letter_counts, offsets).clip(1)[:, None]
    )
    # Never predict `und` for a text with a labelled word, however small the top language's share.
    shares[np.diff(offsets) > 0, 0] = -1

    label_names = pa.array([UNDETERMINED, *model.languages])
    labels = marginals.argmax(axis=1)
    first_indices = ragged.changes(labels, offsets)
    last_indices = np.append(first_indices, len(labels))[1:] - 1
    segment_offsets = np.searchsorted(first_indices, offsets)
    segments = ragged.to_struct_array(
        lang=label_names.take(labels[first_indices]),
        first_word=labelled[first_indices]
        - word_offsets[ragged.parent_indices(segment_offsets)],
        words=labelled[last_indices] - labelled[first_indices] + 1,
    )
    return ragged.to_struct_array(
        lang_pred=label_names.take(shares.argmax(axis=1)),
        score=shares.max(axis=1).round(6),
        segments=ragged.to_list_array(segments, segment_offsets),
    )
