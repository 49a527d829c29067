"""Document quality classification using a calibrated two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from aerostrata.llm.columns import text_bytes
from aerostrata.llm.labelled import sample_labelled_documents
from aerostrata.llm.network import TwoLayerNetwork, fit_network, fit_temperature
from aerostrata.llm.random_indexing import (
    DIMENSIONS,
    embedding_indices,
    train_word_vectors,
)
from aerostrata.llm.workers import make_text_udf
from aerostrata.scratch import release

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
_WORD_BATCH_SIZE = 4096
_CALIBRATION_STRIDE = 5


def _pool_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the mean vector, its squared norm and the mean cosine similarity of adjacent vectors.

    The last two increase with repetition.
    """
    vector_sum = np.zeros(DIMENSIONS)
    similarity_sum = 0.0
    for start in range(0, len(indices), _WORD_BATCH_SIZE):
        batch = vectors.take(indices[start : start + _WORD_BATCH_SIZE + 1], axis=0)
        vector_sum += batch[:_WORD_BATCH_SIZE].sum(axis=0)
        similarity_sum += float(np.einsum("ij,ij", batch[:-1], batch[1:]))
    mean = vector_sum / (len(indices) + 1)
    return np.append(mean, [mean @ mean, similarity_sum / (len(indices) + 1)])


def extract_document_features(vectors: np.ndarray, text: bytes) -> np.ndarray:
    """Concatenate the pooled word vectors, pooled shape vectors and inverse square root of the smoothed word count."""
    words, shapes = embedding_indices(text)
    features = np.concatenate(
        [
            _pool_vectors(vectors, words),
            _pool_vectors(vectors, shapes),
            [(len(words) + 1) ** -0.5],
        ]
    )
    return (features * DIMENSIONS**0.5).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size word vectors and network, or a ``constant`` score if the training data had fewer than two classes."""

    vectors: np.ndarray | None = None
    network: TwoLayerNetwork | None = None
    constant: float | None = None

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. Null text is scored as an empty string."""
        if self.constant is not None:
            return lit(self.constant)

        def score_batch(texts: list[bytes]) -> np.ndarray:
            return self.network.probabilities(
                np.stack(
                    [extract_document_features(self.vectors, text) for text in texts]
                )
            )

        return make_text_udf(score_batch, "double")(text_bytes())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    hidden_units: int = 32,
) -> QualityModel:
    """Train word vectors on all documents and the network on at most ``max_training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality); see :func:`sample_labelled_documents` for edge cases.
    A fifth of each class is held out for temperature scaling. With only one class, the model always returns that class
    as its score. With no labels it always returns 1, since there is no evidence of low quality.
    """
    sample = sample_labelled_documents(docs, labels, max_training_rows)
    classes = [label for (label,) in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        release(sample)
        return QualityModel(constant=float(min(classes, default=1)))
    vectors = train_word_vectors(docs)

    def extract_batch_features(texts: list[bytes]) -> list[np.ndarray]:
        return [extract_document_features(vectors, text) for text in texts]

    features_col = make_text_udf(extract_batch_features, "array<float>")(text_bytes())
    table = sample.select("label", "draw", features_col.alias("features")).toArrow()
    release(sample)
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
    targets = table["label"].to_numpy()
    index_in_class = np.arange(len(targets)) - np.searchsorted(targets, targets)
    calibration_mask = (index_in_class + 1) % _CALIBRATION_STRIDE == 0
    network = fit_network(
        features[~calibration_mask], targets[~calibration_mask], hidden_units
    )
    if calibration_mask.any():
        network.temperature = fit_temperature(
            network.logits(features[calibration_mask]), targets[calibration_mask]
        )
    return QualityModel(vectors, network)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``min_score``. Rows are scored independently, so duplicates are preserved."""
    return docs.filter(model.score() >= min_score)
