"""Test phrase search and benchmark overlap against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import col

from airstar.llm import phrase_index
from airstar.llm.blocks import broadcast
from airstar.llm.decontamination import (
    ContaminationRule,
    compute_benchmark_overlap,
    find_contamination,
    remove_contaminated_documents,
)
from airstar.llm.phrase_index import PhraseIndex
from airstar.operators import joins
from tests.compare import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    column,
    documents,
    prose,
    sha256,
)
from tests.rows import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def reference_matches(words, phrase, slop):
    for start in range(len(words)):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            remaining = iter(words[start:end])
            if phrase[:1] == [words[start]] and all(
                term in remaining for term in phrase
            ):
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_query_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aaaabbcdé", k=rng.randrange(40))) for _ in range(60)]
    phrases = [" ".join(rng.choices("aabbcdéz", k=rng.randrange(6))) for _ in range(80)]
    index = PhraseIndex.build(
        documents(spark, texts).repartition(3), f"{tmp_path}/index", segment_bytes=200
    )
    matches_df = index.search(
        make_df(spark, "phrase_id int, phrase string", list(enumerate(phrases))),
        slop,
        block_bytes=1200,
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in reference_matches(text.split(), phrase.split(), slop)
    ]
    assert_same_rows(matches_df.select("doc_id", "phrase_id", "start", "end"), expected)


def test_search_releases_each_phrase_block_before_next_broadcast(
    spark, tmp_path, monkeypatch
):
    broadcasts = []

    def checked_broadcast(session, block):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        broadcasts.append(broadcast(session, block))
        return broadcasts[-1]

    monkeypatch.setattr(phrase_index, "broadcast", checked_broadcast)
    index = PhraseIndex.build(
        documents(spark, [numbered_words(0, 30)]), f"{tmp_path}/index"
    )
    phrases_df = make_df(
        spark,
        "phrase_id int, phrase string",
        [(n, numbered_words(n, n + 2)) for n in range(20)],
    )
    assert_same_rows(
        index.search(phrases_df, block_bytes=300).select("phrase_id", "start"),
        [(n, n) for n in range(20)],
    )
    assert len(broadcasts) == 3


def test_reports_hits_and_matched_items_and_applies_threshold(spark, tmp_path):
    items = [
        (2, numbered_words(0, 20)),
        (10, numbered_words(5, 18)),
        (3, "Été_SHORT item"),
        (4, "..."),
        (5, None),
        (2, "extra"),
    ]
    texts = [
        numbered_words(0, 20).upper().replace(" ", ",\n"),
        numbered_words(0, 12),
        numbered_words(12, 20),
        numbered_words(0, 13) + " x" * 247,
        numbered_words(0, 13) + " x" * 248,
        "Été short item; été short item, extra",
        None,
    ]
    documents(spark, texts).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, BENCHMARK_SCHEMA, items).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert sorted(find_contamination(spark, tmp_path).collect()) == [
        (0, 20, 20, 2, sha256("10,2"), True),
        (1, 12, 0, 0, sha256(""), False),
        (2, 8, 0, 0, sha256(""), False),
        (3, 260, 13, 1, sha256("2"), True),
        (4, 261, 13, 1, sha256("2"), False),
        (5, 7, 4, 2, sha256("2,3"), True),
        (6, 0, 0, 0, sha256(""), False),
    ]


def test_proximity_search_matches_passage_with_inserted_words(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "measure_bytes", lambda df: 2**62)
    docs_df = documents(
        spark, [f"{numbered_words(0, 6)} so then {numbered_words(6, 13)}"] * 2
    )
    index = PhraseIndex.build(docs_df, f"{tmp_path}/index")
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, numbered_words(0, 13))])
    hits = [
        column(
            compute_benchmark_overlap(
                index, benchmark_df, ContaminationRule(slop=slop)
            ),
            "n_hit",
        )
        for slop in (1, 2)
    ]
    assert hits == [[0, 0], [15, 15]]


def test_handles_edge_case_rows_and_empty_benchmark(spark):
    docs_df = make_edge_case_documents(spark)
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(None, prose(1)), (1, prose(2)), (2, EDGE_CASE_TEXTS[-1][-30_000:])],
    )
    assert_same_rows(
        remove_contaminated_documents(docs_df, benchmark_df),
        docs_df.filter(col("doc_id") < len(EDGE_CASE_TEXTS) - 1),
    )
    assert_same_rows(
        remove_contaminated_documents(docs_df, benchmark_df.limit(0)), docs_df
    )
