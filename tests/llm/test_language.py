"""Test language identification against a pure-Python naive Bayes reference and on held-out data."""

import math
import zlib
from collections import Counter

import pytest

from airstar.llm import language
from airstar.llm.language import fit_language_model, identify_languages, with_language
from tests.llm.documents import make_edge_case_documents, column, documents, prose
from tests.rows import make_df, read_table

LABELLED_SCHEMA = "text string, lang string"


def ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    grams = [
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]
    return [gram for gram in grams if gram != " "]


def test_posteriors_match_reference_naive_bayes(spark):
    train_rows = [
        ("the cat sat", "en"),
        ("a tall hat", "en"),
        ("le chat là", "fr"),
        ("das Tal", "de"),
    ]
    counts = {
        lang: Counter(ngrams(" ".join(t for t, label in train_rows if label == lang)))
        for _, lang in train_rows
    }
    vocabulary = set().union(*counts.values())

    def unnormalized_posterior(text, lang):
        probs = [
            (counts[lang][gram] + 0.1) / (counts[lang].total() + 0.1 * len(vocabulary))
            for gram in ngrams(text)
        ]
        in_vocab_probs = [
            prob
            for prob, gram in zip(probs, ngrams(text), strict=True)
            if gram in vocabulary
        ]
        return sum(label == lang for _, label in train_rows) * math.prod(in_vocab_probs)

    texts = ["at", "LA", "ta", "zzz"]
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [*train_rows, ("at at at", None)]).repartition(
            3
        )
    )
    predictions_df = with_language(documents(spark, texts), model)
    assert column(predictions_df, "lang_pred") == [
        max(counts, key=lambda lang: unnormalized_posterior(text, lang))
        for text in texts
    ]
    expected = [
        max(unnormalized_posterior(text, lang) for lang in counts)
        / sum(unnormalized_posterior(text, lang) for lang in counts)
        for text in texts
    ]
    assert column(predictions_df, "score") == pytest.approx(expected, abs=1e-4)


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("same", "zu"), ("same", "af")])
    )
    predictions_df = with_language(
        documents(spark, [None, "", "12 ! ́ ½", "same", "漢"]), model
    )
    assert column(predictions_df, "lang_pred") == ["und", "und", "und", "af", "af"]
    assert column(predictions_df, "score") == [0, 0, 0, 0.5, 0.5]


def test_model_size_is_bounded_with_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1 << 16)
    alphabets = ["".join(chr(0x4E00 + 8 * n + k) for k in range(8)) for n in range(40)]
    model = fit_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [(prose(1, 200, letters), letters[0]) for letters in alphabets],
        )
    )
    assert model.log_likelihoods.size <= 1 << 16
    unseen_df = documents(spark, [prose(2, 40, letters) for letters in alphabets])
    assert column(with_language(unseen_df, model), "lang_pred") == [
        letters[0] for letters in alphabets
    ]


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs_df = make_edge_case_documents(spark)
    predictions = column(
        with_language(docs_df, fit_language_model(docs_df)), "lang_pred"
    )
    assert len(predictions) == docs_df.count() and set(predictions) <= {
        "en",
        "fr",
        "und",
    }
    assert set(
        column(
            with_language(docs_df, fit_language_model(docs_df.limit(0))), "lang_pred"
        )
    ) == {"und"}


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table(sample_dir, "documents")
    }
    rows = identify_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
