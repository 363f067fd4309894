"""Test SimHash fingerprints, bit-sliced comparison and grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from airstar.llm.simhash import (
    find_close_pairs,
    group_fingerprints,
    group_near_duplicates,
    remove_near_duplicates,
)
from airstar.operators import joins
from tests.llm.documents import make_edge_case_documents, column, documents, prose
from tests.rows import make_df, read_table, settings

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_groups(fingerprints, radius=3):
    groups = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            groups[i] != groups[j]
            and distance(fingerprints[i], fingerprints[j]) <= radius
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


def make_near_duplicate_fingerprints(count, bits=64, seed=0):
    """Generate fingerprints that each differ from an earlier one in up to five of the ``bits`` most significant bits."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64 - bits, 64), rng.randrange(6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    fingerprints = make_near_duplicate_fingerprints(300)
    bucket_ends = np.repeat([1, 64, 65, 67, 300], [1, 63, 1, 2, 233])
    actual = [
        pair
        for batch in find_close_pairs(np.array(fingerprints), bucket_ends, radius)
        for pair in zip(*batch, strict=True)
    ]
    pairs = combinations(range(300), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i] and distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize(
    ("bits", "max_bucket"), [(64, 4096), (20, 16)], ids=["sparse", "crowded"]
)
def test_groups_match_connected_components(spark, monkeypatch, bits, max_bucket):
    monkeypatch.setattr(joins, "measure_bytes", lambda df: 2**62)
    fingerprints = make_near_duplicate_fingerprints(500, bits) + [-1] * 250
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 101}):
        grouped_df = group_fingerprints(
            make_df(spark, FINGERPRINTS_SCHEMA, list(enumerate(fingerprints))),
            max_bucket=max_bucket,
        )
        assert column(grouped_df, "component_id") == reference_groups(fingerprints)


def test_matches_reference_on_sample_corpus_and_short_texts(
    spark, sample_dir, tmp_path
):
    texts = [
        doc["text"]
        for doc in read_table(sample_dir, "documents")
        if doc["n_chars"] < 3000
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "one two",
        "É é",
        "a b c",
        "a b c d",
        "a\xa0b\x1cc",
        "a a a a a",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (n, f"{fingerprints[n]:016x}", group)
        for n, group in enumerate(reference_groups(fingerprints))
    ]
    assert sorted(group_near_duplicates(spark, tmp_path).collect()) == expected


def test_keeps_lowest_doc_id_per_group(spark):
    long_text = prose(1, 3000)
    deduped_df = remove_near_duplicates(
        documents(
            spark,
            {
                5: long_text,
                3: f"{long_text} more",
                9: long_text.upper(),
                7: prose(2, 3000),
            },
        )
    )
    assert column(deduped_df, "doc_id") == [3, 7]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduped_df = remove_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.exceptAll(docs_df).isEmpty()
    )
    assert column(deduped_df, "doc_id") == [0, *range(5, 12), 100, None, None]
