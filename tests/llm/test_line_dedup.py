"""Test line deduplication against a brute-force reference, including after inserts and deletes."""

import random
import string
from collections import defaultdict

import numpy as np
import pytest

from airstar.llm import line_dedup
from airstar.llm.cuckoo import CuckooFilter, ShardedCuckooFilter, FilterFullError
from airstar.llm.line_dedup import LineIndex, LineDedupConfig, remove_repeated_lines
from airstar.operators import joins
from tests.compare import assert_same_rows
from tests.llm.documents import make_edge_case_documents, column, documents

BOILERPLATE_LINE = "All rights are reserved here."


def reference_deduplicate_lines(texts):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    to_drop = {
        (line, n)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
        for n in ids - {max(ids)}
    }
    return [
        "\n".join(
            line for line in texts[n].split("\n") if (normalize(line), n) not in to_drop
        )
        for n in sorted(texts)
    ]


def random_texts(doc_ids, lines):
    rng = random.Random(lines)
    return {
        n: "\n".join(f"a line with the number {rng.randrange(lines)}" for _ in range(8))
        for n in doc_ids
    }


def filter_may_contain(cuckoo_filter, hashes):
    return ShardedCuckooFilter({1: cuckoo_filter.to_bytes()}, 2).may_hold(
        np.ones(len(hashes), int), hashes
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 60_000)
    members = hashes[:30_000]
    non_members = hashes[30_000:]
    cuckoo_filter = CuckooFilter.holding(members[:10_000])
    cuckoo_filter.insert(members[10_000:])
    assert np.count_nonzero(cuckoo_filter.buckets) / cuckoo_filter.buckets.size > 0.9
    assert (
        filter_may_contain(cuckoo_filter, members).all()
        and filter_may_contain(cuckoo_filter, non_members).mean() < 0.001
    )
    cuckoo_filter.remove(members[::2])
    assert (
        filter_may_contain(cuckoo_filter, members[1::2]).all()
        and filter_may_contain(cuckoo_filter, members[::2]).mean() < 0.001
    )
    cuckoo_filter.remove(members[1::2])
    assert not cuckoo_filter.buckets.any()
    with pytest.raises(KeyError):
        cuckoo_filter.remove(members[:1])
    with pytest.raises(FilterFullError):
        CuckooFilter.holding(members[:1]).insert(members[1:20])


def test_removing_one_of_two_colliding_hashes_keeps_the_other():
    colliding_hashes = np.array([5, 5 + (1 << 20)])
    cuckoo_filter = CuckooFilter.holding(colliding_hashes)
    cuckoo_filter.remove(colliding_hashes[:1])
    assert filter_may_contain(cuckoo_filter, colliding_hashes[1:]).all()


def test_line_normalization_and_duplicate_thresholds(spark):
    short = "é" * 19
    accented = "é" * 20
    two_doc_line = "in only two documents, but often"
    texts = [
        f" \t{BOILERPLATE_LINE.upper()}\r\n{short}\n{BOILERPLATE_LINE}\n{two_doc_line}\n{two_doc_line}",
        f"{short}\n{accented}\n{two_doc_line}\n\xa0{BOILERPLATE_LINE}",
        BOILERPLATE_LINE,
        f"{accented}\n{accented.upper()}\n",
        f"{BOILERPLATE_LINE}\n{short}\n{accented}\n{BOILERPLATE_LINE}",
        None,
    ]
    cleaned_df = remove_repeated_lines(documents(spark, texts), counts=True).select(
        "text", "n_lines", "n_dropped"
    )
    expected = [
        (f"{short}\n{two_doc_line}\n{two_doc_line}", 5, 2),
        (f"{short}\n{two_doc_line}\n\xa0{BOILERPLATE_LINE}", 4, 1),
        ("", 1, 1),
        (f"{accented.upper()}\n", 3, 1),
        (texts[4], 4, 0),
        (None, 1, 0),
    ]
    assert_same_rows(cleaned_df, expected)


def test_upserts_and_deletes_match_full_recompute(spark, tmp_path):
    def open_index():
        return LineIndex(spark, str(tmp_path), LineDedupConfig(shards=2))

    def assert_index_up_to_date():
        assert column(
            open_index().clean(documents(spark, indexed_texts)), "text"
        ) == reference_deduplicate_lines(indexed_texts)
        slots = np.frombuffer(
            b"".join(column(open_index()._filters(), "slots", "shard")), np.uint16
        )
        assert np.count_nonzero(slots) == open_index().repeated_keys().count()

    indexed_texts = {}
    for batch in (
        random_texts(range(4), lines=5),
        random_texts(range(2, 60), lines=150),
    ):
        open_index().insert(documents(spark, batch))
        indexed_texts |= batch
        assert_index_up_to_date()
    open_index().delete(documents(spark, dict.fromkeys(range(25, 99))))
    indexed_texts = {n: text for n, text in indexed_texts.items() if n < 25}
    assert_index_up_to_date()
    with pytest.raises(ValueError, match="other settings"):
        LineIndex(spark, str(tmp_path))


def test_index_reshards_when_keys_exceed_shard_capacity(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "_MAX_KEYS_PER_SHARD", 10)
    index = LineIndex(spark, str(tmp_path), LineDedupConfig(shards=1))
    small_batch = random_texts(range(4), lines=5)
    large_batch = random_texts(range(4, 60), lines=150)
    index.insert(documents(spark, small_batch))
    assert index._filters().count() == 1
    index.insert(documents(spark, large_batch))
    assert index._filters().count() >= index.repeated_keys().count() / 10 > 5

    index.delete(documents(spark, small_batch))
    assert column(
        index.clean(documents(spark, large_batch)), "text"
    ) == reference_deduplicate_lines(large_batch)
    slots = np.frombuffer(
        b"".join(column(index._filters(), "slots", "shard")), np.uint16
    )
    assert (
        np.count_nonzero(slots) == index._layout().keys == index.repeated_keys().count()
    )


def test_compaction_purges_deleted_documents_and_allows_further_updates(
    spark, tmp_path
):
    index = LineIndex(spark, f"{tmp_path}/old")
    docs_df = documents(spark, [BOILERPLATE_LINE] * 4)
    index.insert(docs_df)
    index.delete(docs_df.filter("doc_id = 3"))
    compacted = index.compact_into(f"{tmp_path}/new")
    assert column(compacted._read("references"), "doc_id") == [0, 1, 2]
    assert column(compacted.clean(docs_df.filter("doc_id < 3")), "text") == [
        "",
        "",
        BOILERPLATE_LINE,
    ]
    compacted.delete(docs_df.filter("doc_id = 2"))
    assert compacted.repeated_keys().isEmpty()
    with pytest.raises(FileExistsError):
        index.compact_into(compacted.path)


def test_insert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path))
    docs_df = documents(spark, [BOILERPLATE_LINE] * 3)
    for _ in range(2):
        index.insert(docs_df.filter("doc_id < 2"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(index, "_changed_filters", lambda *_: 1 / 0)
        index.insert(docs_df)
    assert column(index.clean(docs_df), "text") == [BOILERPLATE_LINE] * 3


def test_deduplicates_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "measure_bytes", lambda df: 2**62)
    monkeypatch.setattr(line_dedup, "_MAX_PROBES_PER_TASK", 20)
    texts = {
        n: f"{text}\n{BOILERPLATE_LINE}"
        for n, text in random_texts(range(50), lines=120).items()
    }
    index = LineIndex(spark, str(tmp_path), LineDedupConfig(shards=4))
    index.insert(documents(spark, texts))
    assert column(
        index.clean(documents(spark, texts), max_filter_bytes=0), "text"
    ) == reference_deduplicate_lines(texts)


def test_preserves_edge_case_rows_and_counts_duplicate_rows_once(spark):
    docs_df = make_edge_case_documents(spark)
    assert_same_rows(
        remove_repeated_lines(docs_df.union(docs_df)), docs_df.union(docs_df)
    )
    null_id_df = documents(spark, dict.fromkeys([1, 2, None], BOILERPLATE_LINE))
    assert column(remove_repeated_lines(null_id_df), "text") == [
        "",
        BOILERPLATE_LINE,
        "",
    ]
