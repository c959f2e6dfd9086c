"""Toxicity scoring by compression distance to two Zstandard dictionaries, built from toxic and non-toxic text.

Each window of a text is compressed with both dictionaries. Its *gain* is the relative reduction in compressed size
when using the toxic dictionary instead of the non-toxic one. Features measure how often windows reach several gain
thresholds, both in the densest passage and across the whole text. Logistic regression maps them to a probability.

A window is a single word: compressed lengths are whole bytes, and the rounding error over even four words masks the
gain from one toxic word. Single-word windows also let a worker compress each distinct window only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    when,
)

from roamledger.llm.exact_dedup import lower_ascii
from roamledger.llm.tasks import map_texts, sanitize_text
from roamledger.llm.tokenizing import WordCache
from roamledger.llm.words import SPLIT_ON_PUNCTUATION, split_words
from roamledger.scaling import broadcast_if_few_keys, hash_sample
from roamledger.session import materialized

_GAIN_THRESHOLDS = (0.5, 0.65, 0.8, 1.0)
_PASSAGE_WINDOWS = 200
_NUM_FEATURES = 2 * len(_GAIN_THRESHOLDS) + 1
_NUM_FOLDS = 4

_TOXIC_WINDOWS = 1_000
_ORDINARY_WINDOWS = 8_000
_MAX_WINDOW_LENGTH = 32

# Minimum log-likelihood ratio for a window's association with toxic text to count as significant.
_MIN_EVIDENCE = 6.0

# Margins favour whole-word matches over partial ones. Without the filler, short windows are stored uncompressed.
_MARGIN = b"  "
_FILLER = bytes(24)


def _make_compressed_length_fn(
    windows: Sequence[str],
) -> Callable[[Sequence[str]], np.ndarray]:
    """Return a function that computes compressed lengths using a dictionary built from ``windows``."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        search_log=8,
        window_log=17,
        hash_log=16,
        chain_log=16,
    )
    content = (
        _MARGIN * 4 + _MARGIN.join(window.encode() for window in windows) + _MARGIN
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    suffix = _MARGIN + _FILLER
    return lambda texts: np.array(
        [len(compress(_MARGIN + text.encode() + suffix)) for text in texts], np.int64
    )


@dataclass
class Dictionaries:
    """The windows that make up the toxic and non-toxic (``ordinary``) compression dictionaries."""

    toxic: list[str]
    ordinary: list[str]

    def __reduce__(self) -> tuple:
        return Dictionaries, (self.toxic, self.ordinary)

    @cached_property
    def _thresholds_passed(self) -> WordCache:
        toxic_length_fn = _make_compressed_length_fn(self.toxic)
        ordinary_length_fn = _make_compressed_length_fn(self.ordinary)
        overhead = toxic_length_fn(self.toxic).max(initial=0)

        def count_thresholds_passed(windows: list[str]) -> pa.Array:
            toxic_lengths = toxic_length_fn(windows)
            ordinary_lengths = ordinary_length_fn(windows)
            gains = (ordinary_lengths - toxic_lengths) / np.maximum(
                ordinary_lengths - np.minimum(toxic_lengths, overhead), 1
            )
            num_passed = np.searchsorted(_GAIN_THRESHOLDS, gains, side="right").astype(
                np.int32
            )
            return pa.ListArray.from_arrays(np.arange(len(windows) + 1), num_passed)

        return WordCache(count_thresholds_passed)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-scaled word count and, per threshold, its peak hits per passage and hit rate."""
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        vocab_levels = self._thresholds_passed.encode(
            words.vocabulary, np.array([0, len(words.vocabulary)])
        )
        levels = vocab_levels.values.to_numpy()[words.codes]
        lengths = np.diff(words.bounds)
        columns = [lengths]
        for level in range(len(_GAIN_THRESHOLDS)):
            hits = np.flatnonzero(levels > level)
            text_indices = np.searchsorted(words.bounds, hits, side="right") - 1
            passage_ends = np.minimum(
                hits + _PASSAGE_WINDOWS, words.bounds[text_indices + 1]
            )
            max_passage_hits = np.zeros(len(texts), np.int64)
            np.maximum.at(
                max_passage_hits,
                text_indices,
                np.searchsorted(hits, passage_ends) - np.arange(len(hits)),
            )
            columns += [
                max_passage_hits,
                100 * np.bincount(text_indices, minlength=len(texts)) / (lengths + 8),
            ]
        return np.log1p(np.column_stack(columns))


@dataclass
class ToxicityModel:
    """Compression dictionaries and the logistic regression parameters that map their features to a probability."""

    dictionaries: Dictionaries
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return (
            1
            + np.tanh(
                (self.dictionaries.features(texts) @ self.weights + self.intercept) / 2
            )
        ) / 2


def _extract_windows() -> Column:
    return regexp_extract_all("text", lit(r"[^\s\p{Punct}]+"), 0)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, drop near-duplicates within each label by trigram MinHash, and assign a ``fold``.

    Without deduplication, every word of a frequently copied toxic text would look toxic, and the copies would leak
    across folds.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = hash_sample(valid_labels, max_examples, "doc_id")
    texts = docs.select("doc_id", sanitize_text()).join(
        broadcast_if_few_keys(sampled_labels, max_examples), "doc_id"
    )
    minhash_sql = "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))"
    return materialized(
        texts.withColumn("text", lower_ascii(col("text")))
        .withColumn("words", _extract_windows())
        .groupBy(expr(f"coalesce({minhash_sql}, 0)").alias("family"), "toxic")
        .agg(F.min("text").alias("text"))
        .selectExpr("text", "toxic", f"pmod(family, {_NUM_FOLDS}) AS fold")
    )


def _count_windows(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` examples containing each ``window``, as arrays indexed by fold."""

    def count_by_fold(label: int) -> Column:
        return array(
            *(
                expr(f"count_if(toxic = {label} AND fold = {fold})")
                for fold in range(_NUM_FOLDS)
            )
        )

    windows = examples.select(
        "toxic", "fold", explode(array_distinct(_extract_windows())).alias("window")
    )
    counts = windows.groupBy("window").agg(
        count_by_fold(1).alias("toxic"), count_by_fold(0).alias("ordinary")
    )
    return materialized(counts.filter(octet_length("window") <= _MAX_WINDOW_LENGTH))


def _train_dictionaries(
    counts: DataFrame, prior: float, folds: Sequence[int]
) -> Dictionaries:
    """Build one dictionary from the windows most indicative of toxicity, and one from the most frequent of the rest.

    Zstandard's built-in trainer selects by frequency, so it would pick the same content for both classes.
    """
    totals = counts.withColumns(
        {
            label: sum(col(label)[fold] for fold in folds)
            for label in ("toxic", "ordinary")
        }
    )
    toxic_rate = expr("try_divide(toxic, toxic + ordinary)")
    ordinary_llr = coalesce(
        col("ordinary") * log((1 - toxic_rate) / (1 - prior)), lit(0.0)
    )
    llr = when(
        toxic_rate >= (1 + prior) / 2,
        col("toxic") * log(toxic_rate / prior) + ordinary_llr,
    ).otherwise(0.0)

    def get_top_windows(score: Column, is_eligible: Column, limit: int) -> list[str]:
        top_windows = (
            totals.filter(is_eligible).orderBy(score.desc(), "window").limit(limit)
        )
        return top_windows.toArrow()["window"].to_pylist()

    return Dictionaries(
        get_top_windows(llr, llr >= _MIN_EVIDENCE, _TOXIC_WINDOWS),
        get_top_windows(
            col("ordinary"),
            (llr < _MIN_EVIDENCE) & (col("ordinary") > 0),
            _ORDINARY_WINDOWS,
        ),
    )


def _compute_out_of_fold_features(
    examples: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    features = map_texts(
        examples,
        lambda texts: [list(dictionaries.features(texts))],
        "x array<double>",
        ["toxic"],
    )
    return features.select(
        array_to_vector("x").alias("features"),
        col("toxic").cast("double").alias("label"),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit a toxicity model on a hash sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``).

    Labels other than 0 and 1 are ignored, and conflicting labels for an id resolve to toxic. Calibration uses
    out-of-fold features only. If there are no toxic examples, every score is 0; if all examples are toxic, every
    score is 1.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    prior = examples.agg(avg("toxic")).first()[0] or 0
    if prior in (0, 1):
        return ToxicityModel(
            Dictionaries([], []), np.zeros(_NUM_FEATURES), np.inf if prior else -np.inf
        )
    counts = _count_windows(examples)
    folds = range(_NUM_FOLDS)
    out_of_fold_features = (
        _compute_out_of_fold_features(
            examples.filter(col("fold") == fold),
            _train_dictionaries(
                counts, prior, [other for other in folds if other != fold]
            ),
        )
        for fold in folds
    )
    calibration_rows = materialized(reduce(DataFrame.union, out_of_fold_features))
    estimator = LogisticRegression(
        regParam=0.5 / calibration_rows.count(), standardization=False, maxIter=50
    )
    calibration = estimator.fit(calibration_rows)
    return ToxicityModel(
        _train_dictionaries(counts, prior, folds),
        calibration.coefficients.toArray(),
        calibration.intercept,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, a ``score`` in [0, 1], and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text. Null or wordless texts are scored as having no window that reaches a gain
    threshold. Long texts are scored on both their densest passage and the full text. Duplicate rows are each
    scored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        scores = broadcast_model.value.scores(texts)
        return [scores, (scores >= threshold).astype(np.int32)]

    return map_texts(docs, predict, "score double, predicted int", keep)
