"""Language identification by multinomial naive Bayes over hashed character n-grams.

Each task pre-aggregates its n-gram counts into a fixed-size matrix, so training shuffles only the non-zero cells,
regardless of language skew. The log-probabilities are broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from airstar.llm.blocks import apply_text_kernel, broadcast, iter_text_slices
from airstar.llm.corpus import in_fold, read_documents
from airstar.llm.tokens import count_hashed_ngrams, softmax

UNDETERMINED = "und"
NGRAM_LENGTHS = range(1, 5)
MAX_MODEL_CELLS = 1 << 23

_LETTERS_AND_MARKS = "LM"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language and ``2 ** bits`` n-gram bucket columns."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    bits: int

    def predict(self, texts: pa.Array) -> dict:
        counts = count_hashed_ngrams(
            texts, _LETTERS_AND_MARKS, NGRAM_LENGTHS, self.bits
        )
        posteriors = softmax(counts @ self.log_likelihoods.T + self.log_priors)
        top_languages = pa.array(self.languages).take(posteriors.argmax(axis=1))
        predictions = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), top_languages, UNDETERMINED
        )
        scores = pc.if_else(
            pc.equal(predictions, UNDETERMINED), 0.0, posteriors.max(axis=1)
        )
        return {"lang_pred": predictions, "score": scores}


def fit_language_model(
    docs: DataFrame, bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on all rows with a non-null ``lang``. If there are none, the model always predicts ``und``.

    With many languages, ``bits`` is reduced to keep the model within ``MAX_MODEL_CELLS``.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        "text", col("lang").cast("string").alias("lang")
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect())) or {
        UNDETERMINED: 1
    }
    languages = list(doc_counts)
    bits = max(1, min(bits, (MAX_MODEL_CELLS // len(languages)).bit_length() - 1))

    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, languages=languages, bits=bits), "cell int, seen bigint"
    )
    cells, cell_counts = partial_counts.groupBy("cell").sum("seen").toArrow().columns
    counts = np.zeros((len(languages), 1 << bits), np.float32)
    counts.ravel()[cells.to_numpy()] = cell_counts.to_numpy()

    # Buckets unseen in training stay at zero so that they do not favour any language.
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    counts[:, is_observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(list(doc_counts.values())), counts, bits)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``. Ties resolve to the language that sorts first.

    Texts that are null or contain no letters are labelled ``und`` with score 0.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return apply_text_kernel(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], bits: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(languages) << bits, np.int64)
    for batch in batches:
        lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for row_slice in iter_text_slices(batch["text"]):
            counts = count_hashed_ngrams(
                batch["text"][row_slice].fill_null(""),
                _LETTERS_AND_MARKS,
                NGRAM_LENGTHS,
                bits,
            )
            np.add.at(
                totals,
                lang_indices[row_slice][counts.rows] << bits | counts.columns,
                counts.values,
            )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells.astype(np.int32), "seen": totals[cells]})


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = with_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
