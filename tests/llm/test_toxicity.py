"""Test the toxicity classifier, including held-out accuracy. The insults are made up for the tests."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from airstar.llm import toxicity
from airstar.llm.toxicity import (
    TrainingConfig,
    fit_on_training_folds,
    fit_toxicity,
    score_toxicity,
    with_toxicity,
)
from tests.llm.documents import make_edge_case_documents, column, documents, prose
from tests.rows import make_df, read_table

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["snotwurzler", "grumptwerpy", "zurkwit"]
TEXTS = [prose(n, 40) + (f" {INSULTS[n % 3]}" if n % 2 else "") for n in range(120)]


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(len(TEXTS))]
        + [(0, None), (None, 1), (1, 0), (999, 1)],
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(documents(spark, TEXTS), labels)


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    suffixes = [
        "SNOTWURZLER!!",
        "snotwurzl3r",
        "grumptwerpies",
        "snottwurzler",
        "",
        "friend",
    ]
    scores = model.scores(
        pa.array(
            [f"{prose(500 + n, 20)} {suffix}" for n, suffix in enumerate(suffixes)]
        )
    )
    assert (scores >= 0.5).tolist() == [True] * 4 + [False] * 2


def test_model_is_independent_of_partitioning(spark, labels, model):
    refit_model = fit_toxicity(
        documents(spark, TEXTS).repartition(5), labels.repartition(3)
    )
    assert np.array_equal(refit_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_rows": 10}, {"max_bytes": 3000}])
def test_balanced_sample_respects_size_limits(spark, labels, bound):
    config = TrainingConfig(**bound)
    sample = toxicity._balanced_sample(
        documents(spark, TEXTS), labels, config
    ).to_pydict()
    assert set(sample["toxic"]) == {0, 1} and set(sample["text"]) < set(TEXTS)
    assert (
        len(sample["text"]) <= config.max_rows
        and sum(map(len, sample["text"])) <= config.max_bytes
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    label_rows = [
        (n, int(zlib.crc32(str(n).encode()) % 5 == 0)) for n in range(len(TEXTS))
    ]
    make_df(spark, LABELS_SCHEMA, label_rows).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        not fit_on_training_folds(documents(spark, TEXTS), tmp_path)
        .scores(pa.array(TEXTS))
        .any()
    )


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = prose(7, 100_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, long_text + " zurkwit" * 5000])
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_get_valid_probabilities(spark, labels, model):
    docs_df = make_edge_case_documents(spark)
    for fitted_model in (
        model,
        fit_toxicity(docs_df, labels),
        fit_toxicity(docs_df.limit(0), labels),
    ):
        scores = column(with_toxicity(docs_df, fitted_model), "score")
        assert len(scores) == docs_df.count() and all(
            0 <= score <= 1 for score in scores
        )
        assert scores[0] == scores[1] == scores[2]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"] for label in read_table(data_dir, "labels")
    }
    rows = score_toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((1, 0.9), (0, 0.98)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall
