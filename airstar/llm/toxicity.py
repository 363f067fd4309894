"""Toxicity classifier using subword embeddings and a linear softmax layer (Joulin et al., "Bag of tricks", 2017).

Each text is represented by the mean embedding of its words' hashed character n-grams, so an unseen misspelling still
shares most embeddings with the intended word. The model is trained on a bounded sample, and scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, octet_length, xxhash64

from airstar.llm.blocks import (
    apply_text_kernel,
    broadcast,
    lengths_to_offsets,
    sum_segments,
    iter_text_slices,
)
from airstar.llm.corpus import (
    select_id_and_text,
    in_fold,
    read_documents,
    read_table,
    unique_column_name,
)
from airstar.llm.tokens import CsrMatrix, count_hashed_ngrams, softmax
from airstar.runtime import materialize_as_table

TOXICITY_THRESHOLD = 0.5
SUBWORD_LENGTHS = range(3, 7)
BUCKET_BITS = 20

_LETTERS_MARKS_AND_DIGITS = "LMN"
# Zero vectors added to every bag (about 15 words' worth) so that a single n-gram cannot dominate the score.
_PADDING = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample is capped at ``max_rows`` documents and ``max_bytes`` of text, with half of each limit per class.
    Only the ``vectors`` n-gram buckets most associated with the label get an embedding; all others are zero.
    ``sparsity`` is the weight of an L1 penalty on each bucket's contribution to the logits.
    """

    max_rows: int = 20_000
    max_bytes: int = 24 * 1024 * 1024
    vectors: int = 4096
    dimensions: int = 8
    epochs: int = 150
    embedding_rate: float = 2.0
    output_rate: float = 0.1
    sparsity: float = 3e-8
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained binary classifier in which class 1 is toxic.

    A bucket's embedding is ``embeddings[slots[bucket]]``. A slot of -1 means the bucket has no embedding.
    """

    slots: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        hidden = _compute_pooling_weights(texts, self.slots) @ self.embeddings
        return softmax(hidden @ self.weights + self.bias)[:, 1]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``labels (doc_id, toxic)``. Null labels are ignored, and conflicting labels resolve to toxic.

    Both classes are weighted equally. If either class has no examples, the model scores every text as non-toxic.
    """
    sample = _balanced_sample(select_id_and_text(docs), labels, config)
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    slots = np.full(1 << BUCKET_BITS, -1, np.int32)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(
            slots, np.zeros((1, 1)), np.zeros((1, 2)), np.array([0.0, -np.inf])
        )
    slots[_select_informative_buckets(texts, toxic, config.vectors)] = np.arange(
        config.vectors
    )
    pooling_weights = CsrMatrix.stack(
        [
            _compute_pooling_weights(texts[batch], slots)
            for batch in iter_text_slices(texts)
        ]
    )
    return ToxicityModel(slots, *_train_jointly(pooling_weights, toxic, config))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that the text is toxic. Texts without words are scored from the model's bias alone."""
    broadcast_model = broadcast(docs.sparkSession, model)
    return apply_text_kernel(
        docs,
        lambda texts: {output_col: broadcast_model.value.scores(texts)},
        f"`{output_col}` double",
    )


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        with_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _balanced_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample whole documents from each class in deterministic hash order, up to the row and byte limits."""
    labeled_ids = (
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id", lit(config.seed)))
    )
    clean_ids, toxic_ids = (
        labeled_ids.filter(col("toxic") == n)
        .orderBy("draw")
        .limit(config.max_rows // 2)
        for n in (0, 1)
    )
    labeled_docs = docs.fillna("", "text").join(
        F.broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    candidates = materialize_as_table(
        labeled_docs.withColumn("size", octet_length("text") + 1)
    )

    max_class_bytes = config.max_bytes // 2
    candidates = candidates.filter(col("size") <= max_class_bytes)
    sizes = candidates.groupBy("toxic", "draw").sum("size").toArrow().sort_by("draw")
    classes, hashes, byte_counts = (column.to_numpy() for column in sizes.columns)

    def within_byte_limit(label: int) -> Column:
        excluded_hashes = hashes[classes == label][
            np.cumsum(byte_counts[classes == label]) > max_class_bytes
        ]
        return (col("toxic") == label) & (
            col("draw") < int(excluded_hashes[0]) if len(excluded_hashes) else True
        )

    sample = (
        candidates.filter(within_byte_limit(0) | within_byte_limit(1))
        .select("draw", "text", "toxic")
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("text", "ascending")])


def _count_subwords(texts: pa.Array) -> CsrMatrix:
    return count_hashed_ngrams(
        texts, _LETTERS_MARKS_AND_DIGITS, SUBWORD_LENGTHS, BUCKET_BITS
    )


def _compute_pooling_weights(texts: pa.Array, slots: np.ndarray) -> CsrMatrix:
    """Return the mean-pooling weight of each embedding for each text."""
    ngram_counts = _count_subwords(texts)
    columns = slots[ngram_counts.columns]
    has_embedding = columns >= 0
    row_lengths = sum_segments(has_embedding, ngram_counts.offsets, np.int64)
    padded_totals = np.repeat(ngram_counts.row_totals() + _PADDING, row_lengths)
    return CsrMatrix(
        lengths_to_offsets(row_lengths),
        columns[has_embedding],
        ngram_counts.values[has_embedding] / padded_totals,
    )


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the buckets whose presence is most associated with the label, ranked by log-likelihood ratio."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for batch in iter_text_slices(texts):
        ngram_counts = _count_subwords(texts[batch])
        np.add.at(
            doc_freqs.ravel(),
            labels[batch][ngram_counts.rows] << BUCKET_BITS | ngram_counts.columns,
            np.float32(1),
        )
    expected = np.outer(
        doc_freqs.sum(axis=1) / max(doc_freqs.sum(), 1), doc_freqs.sum(axis=0)
    )
    ratio = np.divide(
        doc_freqs, expected, out=np.ones_like(doc_freqs), where=doc_freqs > 0
    )
    return np.argsort(-(doc_freqs * np.log(ratio)).sum(axis=0), kind="stable")[
        :num_buckets
    ]


def _train_jointly(
    pooling_weights: CsrMatrix, labels: np.ndarray, config: TrainingConfig
) -> list[np.ndarray]:
    """Fit the embeddings, output weights and bias by full-batch gradient descent on class-balanced cross-entropy."""
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.1, (config.vectors, config.dimensions))
    weights = rng.normal(0, 1, (config.dimensions, 2))
    bias = np.zeros(2)
    optimizers = [
        _AdamOptimizer(embeddings, config.embedding_rate),
        _AdamOptimizer(weights, config.output_rate),
        _AdamOptimizer(bias, config.output_rate),
    ]
    targets = np.eye(2)[labels]
    sample_weights = (0.5 / np.bincount(labels))[labels, None]
    pooling_weights_t = pooling_weights.transposed(config.vectors)
    for decay in np.linspace(1, 0, config.epochs, endpoint=False):
        bucket_logits = embeddings @ weights
        errors = (
            softmax(pooling_weights @ bucket_logits + bias) - targets
        ) * sample_weights
        bucket_grad = pooling_weights_t @ errors + config.sparsity * np.sign(
            bucket_logits - bucket_logits.mean(axis=1, keepdims=True)
        )
        gradients = (
            bucket_grad @ weights.T,
            embeddings.T @ bucket_grad,
            errors.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.step(gradient, decay)
    return [embeddings, weights, bias]


class _AdamOptimizer:
    """Adam optimizer that updates ``values`` in place (Kingma and Ba, 2015)."""

    MOMENTUM, MEMORY = 0.9, 0.99

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, decay: float) -> None:
        self.steps += 1
        self.mean += (1 - self.MOMENTUM) * (gradient - self.mean)
        self.square += (1 - self.MEMORY) * (gradient**2 - self.square)
        m_hat = self.mean / (1 - self.MOMENTUM**self.steps)
        v_hat = self.square / (1 - self.MEMORY**self.steps)
        self.values -= self.rate * decay * m_hat / (np.sqrt(v_hat) + 1e-12)


def fit_on_training_folds(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on the labels in ``data_dir``, holding out one of five folds."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~in_fold(0, 5))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, using a model trained without the held-out fold."""
    docs = read_documents(spark, data_dir)
    return with_toxicity(docs, fit_on_training_folds(docs, data_dir)).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
