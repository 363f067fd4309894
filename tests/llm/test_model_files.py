"""Test that models give the same predictions after a save/load round trip. The insult is made up for the tests."""

import pytest

from airstar.llm.language import LanguageModel, fit_language_model, with_language
from airstar.llm.model_files import load_model, save_model
from airstar.llm.quality import (
    LabelModel,
    assess_quality,
    fit_label_model,
    with_quality_signals,
)
from airstar.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from tests.compare import normalized_rows
from tests.llm.documents import documents, prose

TEXTS = [prose(n, 40) + " zurkwit" * (n % 2) for n in range(20)] + [None]


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model, model_cls):
        save_model(spark, model, f"{tmp_path}/model.npz")
        return load_model(spark, model_cls, f"{tmp_path}/model.npz")

    return save_and_load


def test_toxicity_model_round_trip(spark, reloaded):
    docs_df = documents(spark, TEXTS)
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    assert normalized_rows(
        with_toxicity(docs_df, reloaded(model, ToxicityModel))
    ) == normalized_rows(with_toxicity(docs_df, model))


def test_language_model_round_trip(spark, reloaded):
    docs_df = documents(spark, TEXTS).selectExpr(
        "doc_id", "text", "if(doc_id % 2 = 0, 'en', 'pt-BR') AS lang"
    )
    model = fit_language_model(docs_df)
    assert normalized_rows(
        with_language(docs_df, reloaded(model, LanguageModel))
    ) == normalized_rows(with_language(docs_df, model))


def test_reloaded_label_model_batch_scores_match_full_corpus_scores(spark, reloaded):
    docs_df = documents(spark, TEXTS)
    model = reloaded(fit_label_model(with_quality_signals(docs_df)), LabelModel)
    scored_batch_df = assess_quality(docs_df.filter("doc_id > 17"), model=model)
    assert normalized_rows(scored_batch_df) == normalized_rows(
        assess_quality(docs_df).filter("doc_id > 17")
    )


def test_load_rejects_wrong_model_type(spark, reloaded):
    with pytest.raises(ValueError, match="no ToxicityModel"):
        reloaded(fit_language_model(documents(spark, [])), ToxicityModel)
