"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The classifier is a sparse logistic regression whose features are a text's words, stems, and stems that occur in several
forms. Features encode presence rather than frequency, so a single insult is not diluted in a long text. Only words that
also occur in clean texts are down-weighted in longer texts, where they are more likely to appear by chance.

For each labelled text that mentions an identity term, training adds counterfactual copies with those terms substituted
and penalises the squared difference between the counterfactual and original logits. This shifts weight from identity
terms to the abusive words that co-occur with them.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, ln, when
from xxhash import xxh3_64_intdigest

from aerostrata.llm.columns import text_bytes
from aerostrata.llm.labelled import sample_labelled_documents
from aerostrata.llm.network import Adam, sigmoid
from aerostrata.llm.workers import ship_library, make_text_udf, text_slices
from aerostrata.scratch import release

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 40_000
# Identity terms by category. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist sikh catholic protestant atheist",
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "gay lesbian bisexual transgender trans queer straight heterosexual homosexual nonbinary",
    "black white asian latino latina hispanic african european arab indigenous",
    "american mexican chinese indian nigerian german french turkish russian japanese",
    "woman man girl boy",
    "women men girls boys immigrants refugees foreigners natives",
    "female male deaf blind disabled autistic elderly young",
)
_NEUTRAL_TERM = b"some"
_SWAPS = 2
_STEM_BYTES = np.array([4, 5, 6, 7], np.uint64)
_STEPS = 500
# Light L2 regularisation spreads weight across words that co-occur in the training data.
_L2_PENALTY = 0.01
_FILTER_BITS = 20
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_NON_ASCII_SEPARATOR = regex.compile(r"[^\x00-\x7F\w]")


def _words(text: bytes) -> set[bytes]:
    if not text.isascii():
        text = _NON_ASCII_SEPARATOR.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return set(text.lower().translate(_WORD_BYTES).split())


def _hash_features(words: set[bytes]) -> np.ndarray:
    """Hash each word and each stem (a short byte prefix of a word). Stem hashes may contain duplicates."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    stems = (
        np.array(list(words), "S8").view("<u8")[:, None] & (1 << 8 * _STEM_BYTES) - 1
    )
    stems = stems[stems >> 8 * (_STEM_BYTES - 1) > 0] * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate([word_hashes, stems]).view(np.int64)


def _deduplicate_features(features: np.ndarray) -> np.ndarray:
    """Deduplicate features, adding an extra one for each stem shared by several words, as that is rarely chance.

    The extra feature differs only in the lowest bit, so a filter on the high bits treats both the same.
    """
    features, counts = np.unique(features, return_counts=True)
    return np.concatenate([features, features[counts > 1] ^ 1])


def generate_counterfactuals(
    words: set[bytes], term_groups: Sequence[Sequence[bytes]], seed: int
) -> list[set[bytes]]:
    """Return copies of ``words`` with identity terms swapped within their groups. The last uses a neutral term."""
    mentions = [
        (term, group) for group in term_groups for term in group if term in words
    ]
    if not mentions:
        return []
    context_words = words.difference(term for term, _ in mentions)
    choose = random.Random(seed).choice
    replacements = [
        [other for other in group if other != term] or [_NEUTRAL_TERM]
        for term, group in mentions
    ]
    return [
        *(context_words.union(map(choose, replacements)) for _ in range(_SWAPS)),
        context_words | {_NEUTRAL_TERM},
    ]


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted feature hashes. A bitmap of their high bits filters out most unknown features before the binary search."""

    features: np.ndarray

    @cached_property
    def _bitmap(self) -> np.ndarray:
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[self.features >> 64 - _FILTER_BITS] = True
        return bitmap

    def present(self, words: set[bytes]) -> np.ndarray:
        """Return the vocabulary indices of the features present in ``words``."""
        features = _hash_features(words)
        features = _deduplicate_features(
            features[self._bitmap[features >> 64 - _FILTER_BITS]]
        )
        indices = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        return np.unique(indices[self.features[indices] == features]).astype(np.int32)


def _toxic_probability(clean_odds: np.ndarray, n_words: int | np.ndarray) -> np.ndarray:
    """Estimate the probability that a text is toxic, given a feature and the text's distinct word count.

    ``clean_odds`` is the feature's ratio of clean to toxic texts, divided by the mean distinct words per clean text.
    """
    return 1 / (1 + clean_odds * n_words)


@dataclass(frozen=True)
class ToxicityModel:
    """A bounded vocabulary with a weight and per-word clean odds (``chance``) for each feature, plus a bias term."""

    vocabulary: _Vocabulary
    weights: np.ndarray
    chance: np.ndarray
    bias: float

    def _logit(self, words: set[bytes]) -> float:
        indices = self.vocabulary.present(words)
        return (
            self.weights[indices] * _toxic_probability(self.chance[indices], len(words))
        ).sum() + self.bias

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null and empty texts get the model's minimum score."""

        def toxicity_scores(texts: list[bytes]) -> np.ndarray:
            return sigmoid(np.array([self._logit(_words(text)) for text in texts]))

        return make_text_udf(toxicity_scores, "double")(text_bytes())


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            doc_features = [
                _deduplicate_features(_hash_features(_words(text)))
                for text in batch["text"][row_slice].to_pylist()
            ]
            labels = np.repeat(
                batch["label"][row_slice].to_numpy(),
                [len(features) for features in doc_features],
            )
            features, inverse, doc_counts = np.unique(
                np.concatenate(doc_features), return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(inverse[labels == 1], minlength=len(features))
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )


def _select_significant_features(
    sample: DataFrame,
    n_toxic: int,
    n_clean: int,
    max_features: int,
    min_g_statistic: float,
) -> pa.Table:
    """Select the features most overrepresented in toxic texts according to the G-test, with their per-class counts."""
    counts = (
        sample.select(text_bytes().alias("text"), "label")
        .mapInArrow(_feature_counts, "feature bigint, toxic bigint, clean bigint")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            when(count > 0, count * ln(count / (positives + negatives))).otherwise(0)
            for count in (positives, negatives)
        )

    positives = col("toxic")
    negatives = col("clean")
    split_log_likelihood = log_likelihood(positives, negatives) + log_likelihood(
        n_toxic - positives, n_clean - negatives
    )
    top_features = (
        counts.filter(positives * n_clean > negatives * n_toxic)
        .withColumn(
            "g", 2 * (split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)))
        )
        .filter(col("g") >= min_g_statistic)
        .orderBy(desc("g"), "feature")
        .limit(max_features)
    )
    return top_features.toArrow().sort_by("feature")


class _SparseFeatureMatrix:
    """A sparse text-by-feature matrix of length-adjusted feature values, built from each text's feature indices."""

    def __init__(
        self, feature_indices: pa.ListArray, n_words: np.ndarray, clean_odds: np.ndarray
    ) -> None:
        self.height = len(feature_indices)
        self._width = len(clean_odds)
        self._rows = np.repeat(
            np.arange(self.height), feature_indices.value_lengths().to_numpy()
        )
        self._columns = feature_indices.flatten().to_numpy()
        self._credits = _toxic_probability(
            clean_odds[self._columns], n_words[self._rows]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._columns] * self._credits, self.height
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, values[self._rows] * self._credits, self._width
        )


def _fit_weights(
    examples: pa.Table, clean_odds: np.ndarray, pairing: float, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy + ``pairing`` * squared logit gaps + ``l1_penalty`` * weights, subject to weights >= 0."""
    labels = examples["label"].to_numpy()
    n_words = examples["n_words"].to_numpy()
    swaps = examples["swaps"].combine_chunks()
    features = _SparseFeatureMatrix(
        examples["present"].combine_chunks(), n_words, clean_odds
    )
    swap_word_counts = np.repeat(n_words, swaps.value_lengths().to_numpy())
    removed, added = (
        _SparseFeatureMatrix(indices, swap_word_counts, clean_odds)
        for indices in swaps.flatten().flatten()
    )
    weights = np.zeros(len(clean_odds))
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    optimiser = Adam([weights, bias])
    for step in range(_STEPS):
        error = sigmoid(features.times(weights) + bias) - labels
        pairing_grad = (
            2 * pairing * (removed.times(weights) - added.times(weights)) / (_SWAPS + 1)
        )
        gradient = (
            features.transposed_times(error)
            + removed.transposed_times(pairing_grad)
            - added.transposed_times(pairing_grad)
        )
        penalty_grad = l1_penalty + _L2_PENALTY * weights
        optimiser.step(
            [gradient + penalty_grad, error.sum(keepdims=True)],
            rate=0.5 * (1 - step / _STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    pairing: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_features: int = 2048,
    min_g_statistic: float = 10.83,
    l1_penalty: float = 0.05,
) -> ToxicityModel:
    """Fit the classifier on at most ``max_training_rows`` labelled sentences or documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); see :func:`sample_labelled_documents` for edge cases. Spark
    counts all features and selects the top ``max_features`` with a G statistic of at least ``min_g_statistic``. Only
    the selected features are collected for each text. ``pairing`` scales the counterfactual penalty, and 0 disables it.
    Weights are non-negative, so benign text never offsets abuse. If only one class is present, every text gets that
    class as its score; with no labels, every text scores 0.
    """
    ship_library(docs.sparkSession)
    sample = sample_labelled_documents(docs, labels, max_training_rows)
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        release(sample)
        empty = np.zeros(0, np.int64)
        return ToxicityModel(
            _Vocabulary(empty), empty, empty, np.inf if 1 in class_counts else -np.inf
        )
    top_features = _select_significant_features(
        sample, class_counts[1], class_counts[0], max_features, min_g_statistic
    )
    vocabulary = _Vocabulary(top_features["feature"].to_numpy())
    term_groups = [group.lower().encode().split() for group in identity_terms]

    def build_example(text: bytes) -> tuple:
        words = _words(text)
        indices = vocabulary.present(words)
        counterfactuals = map(
            vocabulary.present,
            generate_counterfactuals(words, term_groups, xxh3_64_intdigest(text)),
        )
        return (
            len(words),
            indices,
            [
                (np.setdiff1d(indices, other), np.setdiff1d(other, indices))
                for other in counterfactuals
            ],
        )

    def paired_examples(texts: list[bytes]) -> list[tuple]:
        return [build_example(text) for text in texts]

    example_schema = "n_words int, present array<int>, swaps array<struct<lost: array<int>, gained: array<int>>>"
    examples_df = sample.withColumn(
        "example", make_text_udf(paired_examples, example_schema)(text_bytes())
    )
    examples = (
        examples_df.select("label", "draw", "example.*").toArrow().sort_by("draw")
    )
    release(sample)
    mean_clean_words = max(
        examples["n_words"].to_numpy()[examples["label"].to_numpy() == 0].mean(), 1
    )
    clean_odds = (
        top_features["clean"].to_numpy()
        / top_features["toxic"].to_numpy()
        / mean_clean_words
    )
    weights, bias = _fit_weights(examples, clean_odds, pairing, l1_penalty)
    nonzero = weights > 0
    return ToxicityModel(
        _Vocabulary(vocabulary.features[nonzero]),
        weights[nonzero],
        clean_odds[nonzero],
        bias,
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``. Rows are scored independently, so duplicates are preserved."""
    return docs.filter(model.score() < threshold)
