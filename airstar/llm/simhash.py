"""Near-duplicate detection using 64-bit SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share a bucket (Manku, Jain and
Das Sarma, 2007). Oversized buckets are split recursively by the same pigeonhole principle. Within a bucket, one machine
word holds the same bit of 64 fingerprints, so 64 distances are computed at once. Tasks emit a spanning forest of their
matches instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
)

from airstar.llm.blocks import (
    apply_text_kernel,
    iter_bounded_slices,
    expand_ranges,
    to_utf8_bytes,
)
from airstar.llm.corpus import select_id_and_text, join_by_doc_id, read_documents
from airstar.operators.components import connected_components
from airstar.operators.joins import join_lookup
from airstar.runtime import materialize_as_table

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

# A bucket holds the fingerprints that have the same value under a given bit mask.
_BUCKET_COLUMNS = ("mask", "value")
_LANES = 64
_WORDS_PER_BATCH = 16_384
_PLANES_BETWEEN_CHECKS = 8


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)
        )
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    return apply_text_kernel(docs, compute_fingerprints, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per input row; see ``group_fingerprints``."""
    fingerprinted = with_fingerprint(select_id_and_text(docs), shingle_words).drop(
        "text"
    )
    return group_fingerprints(materialize_as_table(fingerprinted), radius)


def group_fingerprints(
    docs: DataFrame, radius: int = 3, max_bucket: int = 4096
) -> DataFrame:
    """Label materialized ``(doc_id, fingerprint)`` rows with the lowest id in their connected component.

    Fingerprints are linked if their Hamming distance is at most ``radius``. Rows with a null id are linked like any
    others; ``component_id`` is null only if every id in the component is null.
    """
    aggregations = [F.min("doc_id").alias("first_id"), count("*").alias("copies")]
    fingerprints = materialize_as_table(docs.groupBy("fingerprint").agg(*aggregations))
    components = connected_components(
        _build_spanning_edges(fingerprints.select("fingerprint"), radius, max_bucket)
    )
    # Most documents are singletons, so leave them out of the lookup and fall back to their own id.
    duplicates = materialize_as_table(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = materialize_as_table(
        duplicates.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    groups = join_lookup(
        duplicates, component_ids, ["component"], by="fingerprint"
    ).select("fingerprint", "component_id")
    members = docs.select("doc_id", "fingerprint")
    labelled = join_lookup(
        members, materialize_as_table(groups), ["fingerprint"], by="doc_id", how="left"
    )
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts with no words form one group.

    Rows that share a ``doc_id``, including null, are kept and deduplicated by text if that id represents any group.
    """
    grouped_by_id = find_near_duplicate_groups(docs, shingle_words, radius).groupBy(
        "doc_id"
    )
    id_stats = grouped_by_id.agg(
        bool_or(expr("doc_id <=> component_id")).alias("stays"),
        count("*").alias("copies"),
    )
    flagged_ids = materialize_as_table(id_stats.filter("NOT stays OR copies > 1"))
    unique_docs = join_by_doc_id(docs, flagged_ids.select("doc_id"), "left_anti")
    repeated_ids = flagged_ids.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_by_doc_id(docs, repeated_ids, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _build_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints, with the same connectivity as all pairs within ``radius``."""
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "A bucket must be allowed at least 2 ** radius fingerprints, and the radius be at least 0."
        )
    # Pigeonhole principle: fingerprints within the radius match on at least two of the radius + 2 bit blocks.
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, radius + 2))
        for offset in range(radius + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucketed = _assign_buckets(
        fingerprints.withColumn("masks", lit(masks).cast("array<bigint>"))
    )
    finalized = []
    while not (oversized := _find_oversized_buckets(bucketed, max_bucket)).isEmpty():
        flagged = join_lookup(
            bucketed, oversized, _BUCKET_COLUMNS, by="fingerprint", how="left"
        )
        finalized.append(flagged.filter(isnull("varying")).drop("varying"))
        refined = flagged.filter(isnotnull("varying")).withColumn(
            "masks", expr(_refine_masks_sql(radius + 1))
        )
        bucketed = materialize_as_table(_assign_buckets(refined).distinct())
    sorted_buckets = (
        reduce(DataFrame.union, finalized, bucketed)
        .repartition(*_BUCKET_COLUMNS)
        .sortWithinPartitions(*_BUCKET_COLUMNS)
    )
    return sorted_buckets.mapInArrow(
        partial(_build_bucket_edges, radius=radius), "a bigint, b bigint"
    )


def _assign_buckets(df: DataFrame) -> DataFrame:
    return df.selectExpr("fingerprint", "explode(masks) AS mask").withColumn(
        "value", expr("fingerprint & mask")
    )


def _find_oversized_buckets(bucketed: DataFrame, max_bucket: int) -> DataFrame:
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = bucketed.groupBy(*_BUCKET_COLUMNS).agg(
        count("*").alias("members"), varying_bits.alias("varying")
    )
    return materialize_as_table(
        buckets.filter(col("members") > max_bucket).drop("members")
    )


def _refine_masks_sql(num_masks: int) -> str:
    """Return SQL that splits a bucket's varying bits round-robin into masks. Close pairs match under at least one."""
    return f"""transform(sequence(0, {num_masks - 1}), part -> aggregate(
        filter(filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1), (bit, n) -> n % {num_masks} = part),
        ~varying,
        (bits, bit) -> bits | shiftleft(1L, bit)))"""


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bucket_ends in _iter_complete_buckets(batches):
        root = np.arange(len(fingerprints))
        for left, right in find_close_pairs(fingerprints, bucket_ends, radius):
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
        has_parent = root != np.arange(len(root))
        yield pa.record_batch(
            {"a": fingerprints[has_parent], "b": fingerprints[root[has_parent]]}
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries, yielding the fingerprints and each one's bucket end offset."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        batch_rows = np.column_stack(
            [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_COLUMNS)]
        )
        rows = np.concatenate([pending, batch_rows])
        ends = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(axis=1)) + 1
        complete, pending = np.split(rows, [ends.max(initial=0)])
        yield complete[:, 0], np.repeat(ends, np.diff(ends, prepend=0))
    yield pending[:, 0], np.full(len(pending), len(pending))


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    word_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch in iter_bounded_slices(word_counts, _WORDS_PER_BATCH):
        local_indices, word_indices = expand_ranges(
            starts[batch] // _LANES, word_counts[batch]
        )
        query_indices = local_indices + batch.start
        lanes = _lane_mask_from(
            starts[query_indices] - word_indices * _LANES
        ) & ~_lane_mask_from(ends[query_indices] - word_indices * _LANES)
        blocks, lanes = _find_lanes_within_radius(
            radius, planes, fingerprints[query_indices], word_indices, lanes
        )
        matches, lane_indices = np.nonzero(_unpack_bits(lanes))
        yield query_indices[blocks[matches]], word_indices[
            blocks[matches]
        ] * _LANES + lane_indices


def _find_lanes_within_radius(
    radius: int,
    planes: np.ndarray,
    queries: np.ndarray,
    word_indices: np.ndarray,
    lanes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with a block of 64 fingerprints. Return the matching blocks' positions and lane masks.

    Each lane has a binary counter, stored as one word per digit and initialised to overflow at ``radius + 1``.
    """
    counter_width = max(1, radius.bit_length())
    initial_count = (1 << counter_width) - 1 - radius
    digits = np.array(
        [
            np.full(len(word_indices), -(initial_count >> digit & 1))
            for digit in range(counter_width)
        ]
    )
    blocks = np.arange(len(word_indices))
    for bit in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[plane][word_indices] ^ -(queries >> plane & 1)
            for plane in (bit, bit + 1)
        )
        # Use a carry-save adder to accumulate two bit planes at once.
        partial_sum = diff_a ^ diff_b
        digits[0], carry = (
            digits[0] ^ partial_sum,
            diff_a & diff_b | digits[0] & partial_sum,
        )
        for digit in range(1, counter_width):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            blocks, queries, word_indices, lanes = (
                blocks[active],
                queries[active],
                word_indices[active],
                lanes[active],
            )
            digits = digits[:, active]
            if len(active) == 0:
                break
    return blocks, lanes


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``w`` of plane ``b`` holds bit ``b`` of 64 fingerprints starting at ``64 * w``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return (
        np.packbits(_unpack_bits(padded).T.ravel(), bitorder="little")
        .view("<i8")
        .reshape(FINGERPRINT_BITS, -1)
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane >= _LANES, 0, np.int64(-1) << first_lane.clip(0, _LANES - 1)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint (3-word shingles) and the lowest id in its group (Hamming radius 3)."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0")
    )
