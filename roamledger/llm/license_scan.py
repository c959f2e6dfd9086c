"""Licence notice detection using a paragraph classifier and template matching.

A multinomial logistic regression on sparse word unigrams and bigrams classifies paragraphs into licence families
or ``unknown``, a class trained on corpus samples. A holdout set calibrates the probabilities and the threshold
below which a paragraph is labelled unknown. A prediction is confirmed if the paragraph contains most of one of
that family's templates.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    octet_length,
    size,
    split,
    when,
)

from roamledger.llm.license_templates import FAMILIES, HARD_NEGATIVES, templates
from roamledger.llm.tasks import map_texts, sanitize_text
from roamledger.llm.words import (
    SPLIT_ON_PUNCTUATION,
    as_bytes,
    lengths_to_offsets,
    split_at_offsets,
    split_words,
)
from roamledger.scaling import hash_sample

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *FAMILIES)

# Maximum lengths in bytes of a blank line (allowing for comment markers) and of a hard-wrapped line.
_BLANK_LINE, _WRAPPED_LINE = 4, 100

_FINDINGS_SCHEMA = (
    "n_paragraphs long, findings array<struct<start: long, end: long, family: string, "
    "probability: double, template_share: double, confirmed: boolean>>"
)


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at line breaks, except in wrapped sentences; return the paragraphs and each text's offsets into them."""
    data, text_offsets = as_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    line_offsets = np.union1d(np.flatnonzero(byte_values == 0x0A) + 1, text_offsets)
    line_lengths = np.diff(line_offsets)
    line_ends = line_offsets[1:]
    last_bytes = byte_values.take(
        line_ends - 2 - (byte_values.take(line_ends - 2, mode="clip") == 0x0D),
        mode="clip",
    )
    ends_paragraph = (
        np.isin(last_bytes, list(b".!?"))
        | (line_lengths <= _BLANK_LINE)
        | (line_lengths > _WRAPPED_LINE)
    )
    split_offsets = np.union1d(line_ends[ends_paragraph], text_offsets)
    return split_at_offsets(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _words(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(SPLIT_ON_PUNCTUATION).split()
    ]


@cache
def _template_bigrams(family: str) -> list[set[tuple[str, str]]]:
    return [set(pairwise(_words(template))) for template in templates(family)]


def template_share(paragraph: str, family: str) -> float:
    """Return the highest fraction of a template's bigrams found in the paragraph, across the family's templates."""
    bigrams = set(pairwise(_words(paragraph)))
    return max(
        len(template & bigrams) / len(template)
        for template in _template_bigrams(family)
    )


class NgramFeatures:
    """Binary unigram and bigram features, with a vocabulary built from the given texts."""

    def __init__(self, texts: Sequence[str]):
        sentences = list(map(_words, texts))
        word_to_id = {
            word: word_id
            for word_id, word in enumerate(sorted(set().union(*sentences)))
        }
        bigram_keys = {
            word_to_id[first] * len(word_to_id) + word_to_id[second]
            for words in sentences
            for first, second in pairwise(words)
        }
        self._words = pa.array(list(word_to_id), pa.large_string())
        self._pairs = np.array(sorted(bigram_keys))
        self.size = len(word_to_id) + len(bigram_keys)

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse text-by-feature matrix as sorted row and column indices (COO format)."""
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        word_ids = (
            pc.index_in(words.vocabulary, value_set=self._words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        known_positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[known_positions].astype(np.int64)
        rows = np.searchsorted(words.bounds, known_positions, side="right") - 1
        bigram_starts = np.flatnonzero(
            (np.diff(known_positions) == 1) & (np.diff(rows) == 0)
        )
        bigram_keys = (
            word_ids[bigram_starts] * len(self._words) + word_ids[bigram_starts + 1]
        )
        bigram_indices = np.searchsorted(self._pairs, bigram_keys)
        in_vocabulary = self._pairs.take(bigram_indices, mode="clip") == bigram_keys
        flat_bigram_indices = (
            rows[bigram_starts[in_vocabulary]] * self.size
            + len(self._words)
            + bigram_indices[in_vocabulary]
        )
        flat_indices = np.sort(
            np.concatenate([rows * self.size + word_ids, flat_bigram_indices])
        )
        return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class LicenseModel:
    """Linear classifier with a row of ``weights`` and an intercept per class in ``CLASSES``, plus its calibration."""

    features: NgramFeatures
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def _logits(self, texts: pa.Array) -> np.ndarray:
        rows, columns = self.features.present(texts)
        return (
            np.column_stack(
                [
                    np.bincount(rows, coefs[columns], len(texts))
                    for coefs in self.weights
                ]
            )
            + self.intercepts
        )

    def calibrate(
        self, texts: pa.Array, labels: np.ndarray, false_positive_rate: float
    ) -> None:
        """Fit the temperature on held-out paragraphs and raise the threshold to meet ``false_positive_rate``."""
        logits = self._logits(texts)

        def compute_log_loss(temperature: float) -> float:
            return -np.log(
                _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-300
            ).sum()

        self.temperature = float(min(np.geomspace(0.25, 4, 33), key=compute_log_loss))
        negative_scores = _softmax(logits[labels == 0] / self.temperature)[:, 1:].max(
            axis=1
        )
        self.threshold = max(
            0.5, float(np.quantile(negative_scores, 1 - false_positive_rate))
        )

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's index in ``CLASSES`` (0 if unknown) and the probability of its most likely family."""
        family_probs = _softmax(self._logits(texts) / self.temperature)[:, 1:]
        max_probs = family_probs.max(axis=1)
        return (
            np.where(max_probs > self.threshold, family_probs.argmax(axis=1) + 1, 0),
            max_probs,
        )


def _sample_paragraphs(docs: DataFrame, sample_size: int) -> list[str]:
    """Hash-sample up to ``sample_size`` lines of typical length, dropping those that match a licence template."""
    lines = docs.select("doc_id", explode(split(sanitize_text(), "\n")).alias("line"))
    eligible_lines = lines.filter(octet_length("line").between(1, 4_000))
    sample = (
        hash_sample(eligible_lines, sample_size, "doc_id", "line")
        .toArrow()["line"]
        .to_pylist()
    )
    return [
        line
        for line in sample
        if all(template_share(line, family) <= 0.5 for family in FAMILIES)
    ]


def _build_training_examples(
    negatives: list[str], examples_per_family: int
) -> list[tuple[str, int]]:
    """Build (text, label) pairs from the negatives and from templates augmented with word dropout and context."""
    rng = random.Random(0)

    def augment(text: str) -> str:
        words = text.split()
        retained_words = [
            word
            for word in words
            if len(words) < 20 or word.istitle() or rng.random() > 0.1
        ]
        prefix, suffix = (
            rng.choice(negatives) if negatives and rng.random() < 0.3 else ""
            for _ in range(2)
        )
        return " ".join([prefix, *retained_words, suffix])

    examples = [(text, 0) for text in negatives]
    for label, texts in enumerate([HARD_NEGATIVES, *map(templates, FAMILIES)]):
        examples += [
            (augment(text), label) for text in islice(cycle(texts), examples_per_family)
        ]
    rng.shuffle(examples)
    return examples


def fit_license_model(
    docs: DataFrame,
    max_paragraphs: int = 3_000,
    examples_per_family: int = 160,
    false_positive_rate: float = 0.001,
) -> LicenseModel:
    """Train on ``examples_per_family`` variants of each family's templates and up to ``max_paragraphs`` of the corpus.

    A quarter of the examples is held out for calibration, which targets ``false_positive_rate`` on the unknown class.
    """
    features = NgramFeatures(
        [*HARD_NEGATIVES, *(text for family in FAMILIES for text in templates(family))]
    )
    texts, labels = zip(
        *_build_training_examples(
            _sample_paragraphs(docs, max_paragraphs), examples_per_family
        )
    )
    texts, labels, n_holdout = pa.array(texts), np.array(labels), len(texts) // 4

    rows, columns = features.present(texts[n_holdout:])
    row_offsets = np.searchsorted(rows, np.arange(len(texts) - n_holdout + 1))
    vectors = (
        SparseVector(features.size, columns[start:end], np.ones(end - start))
        for start, end in pairwise(row_offsets)
    )
    train_df = docs.sparkSession.createDataFrame(
        zip(vectors, map(float, labels[n_holdout:])), ["features", "label"]
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    lr_model = estimator.fit(train_df)

    model = LicenseModel(
        features,
        lr_model.coefficientMatrix.toArray(),
        lr_model.interceptVector.toArray(),
    )
    model.calibrate(texts[:n_holdout], labels[:n_holdout], false_positive_rate)
    return model


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_template_share: float = 0.75,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Classify every paragraph and return ``keep_columns``, ``n_paragraphs``, ``findings`` and ``families``.

    A finding is a paragraph assigned to a licence family, spanning code points ``start`` to ``end`` (exclusive).
    It is ``confirmed`` if its ``template_share`` is at least ``min_template_share``. ``families`` lists the confirmed
    families sorted by name, or just ``unknown`` if there are none, as for null or empty text. A tie between families
    leaves a paragraph unknown. Duplicate rows are scanned independently, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> list:
        paragraphs, text_offsets = split_paragraphs(texts)
        labels, probabilities = model.classify(paragraphs)
        char_offsets = lengths_to_offsets(pc.utf8_length(paragraphs).to_numpy())
        findings = [[] for _ in range(len(texts))]
        for paragraph_index in np.flatnonzero(labels):
            text_index = (
                np.searchsorted(text_offsets, paragraph_index, side="right") - 1
            )
            family = CLASSES[labels[paragraph_index]]
            start, end = (
                char_offsets[paragraph_index : paragraph_index + 2]
                - char_offsets[text_offsets[text_index]]
            )
            share = template_share(paragraphs[paragraph_index].as_py(), family)
            findings[text_index].append(
                (
                    start,
                    end,
                    family,
                    probabilities[paragraph_index],
                    share,
                    share >= min_template_share,
                )
            )
        return [np.diff(text_offsets), findings]

    confirmed_families = expr(
        "array_sort(array_distinct(filter(findings, finding -> finding.confirmed).family))"
    )
    families = when(size(confirmed_families) > 0, confirmed_families).otherwise(
        array(lit(UNKNOWN))
    )
    return map_texts(docs, scan_batch, _FINDINGS_SCHEMA, keep_columns).withColumn(
        "families", families
    )
