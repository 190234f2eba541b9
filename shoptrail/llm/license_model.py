"""Sparse logistic regression over word unigrams and bigrams that classifies short text windows by license family.

The model has one output per family and one for `UNKNOWN`, a notice for any other license. Outputs are
independent (multi-label), since a paragraph can name two licenses, and each is calibrated on held-out examples.
"""

import random
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, repeat

import numpy as np

from shoptrail.llm.arrays import mark_run_starts
from shoptrail.llm.license_templates import (
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    OTHER_TITLES,
    VERSIONS,
    LicenseFamily,
)

UNKNOWN = "unknown"
WINDOW_WORDS = 32
EXAMPLES_PER_CLASS = 400
EPOCHS = 8
BATCH_SIZE = 128
LEARNING_RATE = 0.5

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

Words = list[bytes]
Example = tuple[Words, set[str]]


def plain_words(text: bytes | str) -> Words:
    """Split text into lowercase words, dropping ASCII punctuation and normalizing "licence" to "license"."""
    encoded = text.encode() if isinstance(text, str) else text
    return encoded.translate(_NORMALIZATION_TABLE).replace(b"licenc", b"licens").split()


class TemplateMatcher:
    """Scores text against each family's titles and clauses by the fraction of template bigrams it contains."""

    def __init__(self, families: Iterable[LicenseFamily]):
        self._pairs = {
            family.name: [
                set(pairwise(plain_words(text)))
                for text in family.titles + family.clauses
            ]
            for family in families
        }
        if not all(templates and all(templates) for templates in self._pairs.values()):
            raise ValueError("A family needs templates of two or more words")

    def matches(self, words: Words, min_similarity: float) -> dict[str, float]:
        """Return the score of each family that reaches ``min_similarity``, unless another match subsumes it.

        For example, "CC BY" is not reported for "CC BY-NC", nor the GPL for an LGPL notice.
        """
        text_bigrams = set(pairwise(words))
        candidates = []
        for family, templates in self._pairs.items():
            scores = [
                len(template & text_bigrams) / len(template) for template in templates
            ]
            overlaps = [
                template & text_bigrams
                for template, score in zip(templates, scores)
                if score >= min_similarity
            ]
            if overlaps:
                candidates.append((max(scores), set().union(*overlaps), family))
        similarities, covered_bigrams = {}, set()
        for similarity, bigrams, family in sorted(
            candidates, key=lambda match: (-match[0], -len(match[1]))
        ):
            if len(bigrams - covered_bigrams) > (
                0 if similarity == 1 else len(bigrams) / 2
            ):
                similarities[family] = similarity
                covered_bigrams |= bigrams
        return similarities


@dataclass(frozen=True)
class LicenseModel:
    """Linear license classifier over unigram and bigram features.

    Word ids start at 1, and 0 means out of vocabulary. ``pairs`` holds the sorted codes of the known bigrams.
    ``weights`` has one row per word id followed by one per bigram, and one column per entry in ``classes``.
    """

    classes: tuple[str, ...]
    templates: TemplateMatcher
    word_numbers: dict[bytes, int]
    pairs: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def number(self, words: Iterable[bytes]) -> np.ndarray:
        return np.fromiter(map(self.word_numbers.get, words, repeat(0)), np.int32)

    def features(
        self, word_ids: np.ndarray, paragraph_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and feature id (row in ``weights``) of each known unigram and bigram, in text order."""
        unigram_positions = np.flatnonzero(word_ids)
        bigram_positions = unigram_positions[:-1][
            (np.diff(unigram_positions) == 1)
            & (np.diff(paragraph_ids[unigram_positions]) == 0)
        ]
        bigram_codes = (
            word_ids[bigram_positions].astype(np.int64) << 32
            | word_ids[bigram_positions + 1]
        )
        bigram_ids = self.pairs.searchsorted(bigram_codes)
        in_vocab = self.pairs.take(bigram_ids, mode="clip") == bigram_codes
        positions = np.r_[unigram_positions, bigram_positions[in_vocab]]
        order = np.argsort(positions, kind="stable")
        return (
            positions[order],
            np.r_[
                word_ids[unigram_positions],
                len(self.word_numbers) + 1 + bigram_ids[in_vocab],
            ][order],
        )

    def evidence(
        self, segment_ids: np.ndarray, feature_ids: np.ndarray, n_segments: int
    ) -> np.ndarray:
        """Sum feature weights per text segment. ``segment_ids`` gives each feature's segment and must be sorted."""
        sums = np.zeros((n_segments, len(self.classes)), np.float32)
        starts = np.flatnonzero(mark_run_starts(segment_ids))
        sums[segment_ids[starts]] = np.add.reduceat(
            self.weights.take(feature_ids, axis=0), starts
        )
        return sums

    def logits(self, texts: Sequence[Words]) -> np.ndarray:
        return self.evidence(*self.sparse_rows(texts), len(texts)) + self.intercepts

    def sparse_rows(self, texts: Sequence[Words]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and feature id (row in ``weights``) of every feature in ``texts``."""
        text_ids = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        positions, feature_ids = self.features(
            self.number(word for words in texts for word in words), text_ids
        )
        return text_ids[positions], feature_ids


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_license_model(
    background_texts: Sequence[str], families: Sequence[LicenseFamily], seed: int = 0
) -> LicenseModel:
    """Fit on synthetic notices built from ``families``, using ``background_texts`` as context and negatives."""
    matcher = TemplateMatcher(families)
    examples = generate_training_examples(
        background_texts, families, random.Random(seed)
    )
    held_out = examples[: len(examples) // 4]
    training = examples[len(examples) // 4 :]
    titles = [*(title for family in families for title in family.titles), *OTHER_TITLES]
    phrases = [
        template.format(title + version)
        for template in NOTICE_TEMPLATES
        for title in titles
        for version in set(VERSIONS)
    ]
    phrases = [
        *map(
            plain_words,
            [
                *phrases,
                *HARD_NEGATIVES,
                *(clause for family in families for clause in family.clauses),
            ],
        )
    ]
    vocab = {
        word: word_id
        for word_id, word in enumerate(
            sorted({word for words in phrases for word in words}), 1
        )
    }
    bigrams = np.unique(
        [
            vocab[left] << 32 | vocab[right]
            for words in phrases
            for left, right in pairwise(words)
        ]
    )
    classes = (*(family.name for family in families), UNKNOWN)
    weights = np.zeros((len(vocab) + 1 + len(bigrams), len(classes)), np.float32)
    log_prior = np.full(
        len(classes), -np.log(len(examples) / EXAMPLES_PER_CLASS), np.float32
    )
    return _calibrate_model(
        _train_weights(
            LicenseModel(classes, matcher, vocab, bigrams, weights, log_prior), training
        ),
        held_out,
    )


def generate_training_examples(
    background_texts: Sequence[str],
    families: Sequence[LicenseFamily],
    rng: random.Random,
) -> list[Example]:
    """Generate shuffled, labeled word windows: single notices, notice pairs, hard negatives and background text."""
    matcher = TemplateMatcher(families)
    fillers = [
        words
        for words in map(plain_words, background_texts)
        if words and not matcher.matches(words, 1.0)
    ]
    fillers = [words for words in fillers if b"license" not in words] or [
        plain_words(text) for text in HARD_NEGATIVES
    ]

    def sample_filler(n_words: int) -> Words:
        words = rng.choice(fillers)
        return words[rng.randint(0, max(0, len(words) - n_words)) :][:n_words]

    def sample_notice(family: LicenseFamily | None) -> Words:
        if family and family.clauses and (not family.titles or rng.random() < 0.3):
            return plain_words(rng.choice(family.clauses))
        synthetic_title = f"{b' '.join(sample_filler(rng.randint(1, 2))).decode()} {rng.choice(OTHER_TITLES)}"
        title = rng.choice(family.titles) if family else synthetic_title
        return plain_words(
            rng.choice(NOTICE_TEMPLATES).format(title + rng.choice(VERSIONS))
        )

    def add_context(words: Words) -> Words:
        n_context = max(0, WINDOW_WORDS - len(words)) * (rng.random() < 0.6)
        n_before = rng.randint(0, n_context)
        return sample_filler(n_before) + words + sample_filler(n_context - n_before)

    def sample_keyword_negative() -> Words:
        """Build a negative example from isolated notice words, one of which may be repeated."""
        notices = [sample_notice(rng.choice(families)) for _ in range(3)]
        words = [
            rng.choice([word for word in notice if word != b"license"])
            for notice in notices
        ]
        return [words[0]] * rng.choice([1, 1, 2, 8]) + [
            b"other",
            words[1],
            b"other",
            words[2],
        ]

    examples: list[Example] = []
    for _ in range(EXAMPLES_PER_CLASS):
        examples += [
            (add_context(sample_notice(family)), {family.name}) for family in families
        ]
        examples += [(add_context(sample_notice(None)), {UNKNOWN}) for _ in range(4)]
        for family_a, family_b in (rng.choices(families, k=2) for _ in range(4)):
            examples.append(
                (
                    sample_notice(family_a) + sample_notice(family_b),
                    {family_a.name, family_b.name},
                )
            )
        examples += [
            (add_context(plain_words(rng.choice(HARD_NEGATIVES))), set())
            for _ in range(2)
        ]
        examples += [(add_context(sample_keyword_negative()), set()) for _ in range(3)]
        examples += [
            (sample_filler(rng.randint(1, WINDOW_WORDS)), set()) for _ in range(8)
        ]
    rng.shuffle(examples)
    return examples


def _encode_targets(model: LicenseModel, examples: Sequence[Example]) -> np.ndarray:
    return np.array(
        [[name in labels for name in model.classes] for _, labels in examples],
        np.float32,
    )


def _train_weights(model: LicenseModel, examples: Sequence[Example]) -> LicenseModel:
    """Minimise the logistic loss with AdaGrad, updating only the features present in each mini-batch."""
    model = replace(
        model, weights=model.weights.copy(), intercepts=model.intercepts.copy()
    )
    batches = [
        examples[start : start + BATCH_SIZE]
        for start in range(0, len(examples), BATCH_SIZE)
    ]
    batches = [
        (
            *model.sparse_rows([words for words, _ in batch]),
            _encode_targets(model, batch),
        )
        for batch in batches
    ]
    weight_accumulator = np.ones_like(model.weights)
    intercept_accumulator = np.ones_like(model.intercepts)
    for text_ids, feature_ids, targets in batches * EPOCHS:
        errors = (
            sigmoid(
                model.evidence(text_ids, feature_ids, len(targets)) + model.intercepts
            )
            - targets
        )
        order = np.argsort(feature_ids, kind="stable")
        starts = np.flatnonzero(mark_run_starts(feature_ids[order]))
        active_features = feature_ids[order[starts]]
        gradient = np.add.reduceat(errors[text_ids[order]], starts)
        weight_accumulator[active_features] += gradient**2
        model.weights[active_features] -= (
            LEARNING_RATE * gradient / np.sqrt(weight_accumulator[active_features])
        )
        intercept_accumulator += errors.sum(axis=0) ** 2
        model.intercepts[:] -= (
            LEARNING_RATE * errors.sum(axis=0) / np.sqrt(intercept_accumulator)
        )
    return model


def _calibrate_model(model: LicenseModel, examples: Sequence[Example]) -> LicenseModel:
    """Fit per-class Platt scaling on ``examples`` and apply it to the weights and intercepts."""
    logits = model.logits([words for words, _ in examples])
    targets = _encode_targets(model, examples)
    slopes, biases = np.array(
        [*map(_fit_platt_scaling, logits.T, targets.T)], np.float32
    ).T
    return replace(
        model,
        weights=model.weights * slopes,
        intercepts=model.intercepts * slopes + biases,
    )


def _fit_platt_scaling(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the slope and bias using Newton's method with step halving.

    L2 regularization towards the identity transform keeps the slope finite when the classes are separable.
    """
    inputs = np.c_[logits, np.ones(len(logits))]
    identity_params = np.array([1.0, 0.0])

    def loss(candidate: np.ndarray) -> float:
        scaled = inputs @ candidate
        return (
            np.sum(np.logaddexp(0, scaled) - targets * scaled)
            + np.sum((candidate - identity_params) ** 2) / 2
        )

    params = identity_params
    while True:
        predicted = sigmoid(inputs @ params)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (predicted - targets) + params - identity_params
        )
        while loss(params - step) > loss(params):
            step /= 2
        if loss(params) - loss(params - step) < 1e-9:
            return params
        params = params - step
