"""Test quality signals against a pure-Python reference, and the label model against known accuracies and held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airstar.llm import quality
from airstar.llm.quality import (
    LabelModel,
    assess_quality,
    judge_quality,
    remove_low_quality_documents,
)
from tests.compare import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    column,
    documents,
    prose,
)
from tests.rows import read_table

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def plain_signals(text):
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a\n", "A ", "é#", "\xa0", "\r\n", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(deadline=None)
def test_signals_match_reference_counts(texts):
    signals = pa.table(quality._compute_signals(pa.array(texts))).select(BASE_METRICS)
    assert [tuple(row.values()) for row in signals.to_pylist()] == list(
        map(plain_signals, texts)
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.55])
    is_good = rng.random(50_000) < 0.7
    true_labels = np.where(is_good, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)
    accepted_posterior, rejected_posterior = model.posteriors(
        np.array([[1, 0, 0, -1, -1], [-1, 0, 0, 1, 1]])
    )
    assert rejected_posterior < 0.5 < accepted_posterior


def test_tolerates_single_negative_vote_but_rejects_low_quality_text(spark):
    repeated_lines_text = prose(0) + "\nagain." * 3
    low_quality_texts = [
        prose(1).replace(" ", "### "),
        prose(2).upper().replace(" ", "!! "),
        "buy now " * 50,
    ]
    scored_df = assess_quality(
        documents(
            spark, [repeated_lines_text, *low_quality_texts, *map(prose, range(3, 40))]
        )
    )
    assert column(scored_df, "objections")[0] == "repeated_lines"
    assert [score >= 0.5 for score in column(scored_df, "quality")] == [
        True,
        False,
        False,
        False,
    ] + [True] * 37


def test_rejects_only_hard_limit_violations_in_clean_corpus(spark, tmp_path):
    repeated_text = " ".join([prose(9, 25)] * 2)
    texts = [
        None,
        prose(0, 49),
        prose(1, 50),
        f"{repeated_text} {prose(2, 50)}",
        f"{repeated_text} {prose(3, 49)}",
    ]
    documents(spark, texts + list(map(prose, range(10, 40)))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = judge_quality(spark, tmp_path)
    assert (
        column(result_df, "base_failed")
        == [True, True, False, False, True] + [False] * 30
    )
    assert column(result_df, "kept") == [False, False, True, True, False] + [True] * 30


def test_handles_edge_case_rows(spark):
    scored_table = (
        assess_quality(make_edge_case_documents(spark)).toArrow().sort_by("doc_id")
    )
    actual = [
        tuple(row.values()) for row in scored_table.select(BASE_METRICS).to_pylist()
    ]
    assert actual[:-4] == [plain_signals(text or "") for text in EDGE_CASE_TEXTS]
    assert all(0 <= score <= 1 for score in scored_table["quality"].to_pylist())


def test_filter_keeps_prose_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark).filter("doc_id IS NOT NULL")
    assert_same_rows(
        remove_low_quality_documents(docs_df),
        docs_df.filter(f"doc_id >= {len(EDGE_CASE_TEXTS) - 1}"),
    )
    mixed_quality_df = documents(
        spark, [prose(1).replace(" ", "### "), *map(prose, range(2, 20))]
    )
    assert column(remove_low_quality_documents(mixed_quality_df), "doc_id") == list(
        range(1, 19)
    )


def test_predictions_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        label["doc_id"]: label["quality"] for label in read_table(data_dir, "labels")
    }
    rows = judge_quality(spark, data_dir).filter("NOT base_failed").collect()
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in rows
                    if true_labels.get(row.doc_id) == label
                ]
            )
            > min_recall
        )
