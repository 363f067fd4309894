"""A positional inverted index of a corpus, for exact phrase and proximity search.

The corpus is split into bounded-size segments as it is read, and the index stores one posting list per segment and
term. Building it needs no shuffle, and row size is bounded even for the most frequent terms. A search reads only the
postings of the query terms and processes each segment independently: the rarest term of a phrase generates candidate
start positions, which are intersected with the other terms' offset-adjusted posting lists, from rarest to most frequent.

Terms are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    translate,
    xxhash64,
)

from airstar.llm.blocks import (
    iter_bounded_slices,
    broadcast,
    expand_ranges,
    lengths_to_offsets,
    release_memory,
    sum_segments,
    iter_text_slices,
    to_utf8_bytes,
)
from airstar.llm.corpus import select_id_and_text
from airstar.llm.tokens import TokenizedTexts
from airstar.operators.joins import measure_bytes
from airstar.runtime import materialize_as_table

TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
SEGMENT_BYTES = 8 * 1024 * 1024
QUERY_BLOCK_BYTES = 32 * 1024 * 1024

# The empty term is reserved for the row listing a segment's documents. All other rows store delta-encoded positions.
_DIRECTORY_TERM = ""
_GAP_DTYPE = np.dtype("<u4")
_POSTINGS_SCHEMA = "segment bigint, term string, gaps binary, doc_ids array<bigint>, doc_words array<bigint>"
_CANDIDATES_PER_BATCH = 500_000


def extract_terms(text: Column | str) -> Column:
    """Split ``text`` into an array of terms, using the same tokenization as the index."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(f"{TERM_CHARACTER}+"), 0)


class PhraseIndex:
    """A positional index stored at ``path``. ``(segment, ordinal)`` uniquely identifies a row, regardless of its id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        postings = select_id_and_text(docs).mapInArrow(
            partial(_build_postings, segment_bytes=segment_bytes), _POSTINGS_SCHEMA
        )
        postings.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``(segment, ordinal, doc_id, n_words)`` for each indexed row."""
        exploded_docs = posexplode(arrays_zip("doc_ids", "doc_words")).alias(
            "ordinal", "doc"
        )
        entries = self.postings.filter(col("term") == _DIRECTORY_TERM).select(
            "segment", exploded_docs
        )
        return entries.selectExpr(
            "segment", "ordinal", "doc.doc_ids AS doc_id", "doc.doc_words AS n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return every match of ``phrases`` as ``(segment, ordinal, doc_id, phrase_id, start, end)``.

        ``phrases`` must be a materialized DataFrame of ``(phrase_id, phrase)``. Terms must appear in order, with at
        most ``slop`` intervening words in total. Each start is reported once, with its nearest end. Both are word
        offsets within the document, and ``end`` is exclusive. A phrase without terms matches nothing.

        Phrases are broadcast in blocks of about ``block_bytes``. Each block's matches are materialized before the
        next is broadcast, so only one block is in memory at a time.
        """
        phrases = phrases.select("phrase_id", "phrase")
        num_blocks = max(1, math.ceil(measure_bytes(phrases) / block_bytes))
        block_id = pmod(xxhash64("phrase_id", "phrase"), lit(num_blocks))
        block_matches = [
            self._search_block(phrases.filter(block_id == block).distinct(), slop)
            for block in range(num_blocks)
        ]
        return reduce(DataFrame.union, block_matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        phrase_ids, texts = (
            column.combine_chunks() for column in phrases.toArrow().columns
        )
        broadcast_queries = broadcast(self.spark, (phrase_ids, _tokenize(texts)))
        terms = phrases.select(
            explode(array_append(extract_terms("phrase"), _DIRECTORY_TERM)).alias(
                "term"
            )
        ).distinct()
        id_type = phrases.schema["phrase_id"].dataType.simpleString()
        matches = (
            self.postings.join(F.broadcast(terms), "term", "left_semi")
            .groupBy("segment")
            .applyInArrow(
                lambda rows: _search_segment(rows, *broadcast_queries.value, slop),
                f"segment bigint, ordinal int, doc_id bigint, phrase_id {id_type}, start bigint, end bigint",
            )
        )
        try:
            return materialize_as_table(matches)
        finally:
            broadcast_queries.destroy()


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(
        [text.lower() for text in to_utf8_bytes(texts)], TERM_CHARACTER
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], segment_bytes):
            yield from _build_segment_postings(
                next(segment_ids),
                batch["doc_id"][row_slice],
                _tokenize(batch["text"][row_slice]),
            )
    release_memory()


def _build_segment_postings(
    segment: int, doc_ids: pa.Array, tokens: TokenizedTexts
) -> list[pa.RecordBatch]:
    positions = np.sort(
        tokens.ids.astype(np.int64) << 32 | np.arange(len(tokens.ids))
    ).astype(_GAP_DTYPE)
    offsets = lengths_to_offsets(np.bincount(tokens.ids))
    gaps = positions - np.roll(positions, 1)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [
        None,
        pa.py_buffer((offsets * _GAP_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(gaps),
    ]
    postings = {
        "term": tokens.vocabulary.cast(pa.string()),
        "gaps": pa.Array.from_buffers(pa.binary(), len(tokens.vocabulary), buffers),
    }
    directory = {
        "term": [_DIRECTORY_TERM],
        "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        "doc_words": [tokens.counts],
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(directory)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(segment, rows.num_rows)).to_batches()


@dataclass(frozen=True)
class _Postings:
    """A segment's posting lists, packed into one sorted array of ``term_id << 32 | position`` ending in a sentinel."""

    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def decode(cls, gaps: pa.ChunkedArray) -> _Postings:
        lengths = pc.binary_length(gaps).to_numpy() // _GAP_DTYPE.itemsize
        offsets = lengths_to_offsets(lengths)
        prefix_sums = lengths_to_offsets(
            np.frombuffer(b"".join(gaps.to_pylist()), _GAP_DTYPE)
        )
        entries = prefix_sums[1:] + np.repeat(
            (np.arange(len(lengths)) << 32) - prefix_sums[offsets[:-1]], lengths
        )
        return cls(np.append(entries, (len(lengths) + 1) << 32), offsets)

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all valid positions if none."""
        return self.entries[
            np.searchsorted(self.entries, (term_ids << 32) + positions)
        ] - (term_ids << 32)


def _search_segment(
    rows: pa.Table, phrase_ids: pa.Array, phrases: TokenizedTexts, slop: int
) -> pa.Table:
    directory = rows.filter(pc.field("term") == _DIRECTORY_TERM)
    posting_lists = rows.filter(pc.field("term") != _DIRECTORY_TERM)
    vocab_to_term_id = pc.index_in(
        phrases.vocabulary.cast(pa.string()), posting_lists["term"].combine_chunks()
    )
    query_term_ids = (
        vocab_to_term_id.fill_null(-1).to_numpy().astype(np.int64)[phrases.ids]
    )
    match_batches = [
        np.empty((3, 0), np.int64),
        *_find_occurrences(
            _Postings.decode(posting_lists["gaps"]), query_term_ids, phrases, slop
        ),
    ]
    phrase_indices, starts, ends = np.concatenate(match_batches, axis=1)

    doc_starts = lengths_to_offsets(directory["doc_words"][0].values.to_numpy())
    ordinals = np.searchsorted(doc_starts, starts, side="right") - 1
    matches = {
        "segment": pa.repeat(rows["segment"][0], len(starts)),
        "ordinal": ordinals.astype(np.int32),
        "doc_id": directory["doc_ids"][0].values.take(ordinals),
        "phrase_id": phrase_ids.take(phrase_indices),
        "start": starts - doc_starts[ordinals],
        "end": ends - doc_starts[ordinals],
    }
    return pa.table(matches).filter(pa.array(ends <= doc_starts[ordinals + 1]))


def _find_occurrences(
    postings: _Postings, query_term_ids: np.ndarray, phrases: TokenizedTexts, slop: int
) -> Iterator[np.ndarray]:
    """Yield the phrase index, start and end of each match in batches. Equal-length phrases are processed together."""
    is_candidate = ~sum_segments(query_term_ids < 0, phrases.offsets, bool) & (
        phrases.counts > 0
    )
    for length in np.unique(phrases.counts[is_candidate]):
        phrase_indices = np.flatnonzero(is_candidate & (phrases.counts == length))
        term_ids = query_term_ids[
            phrases.offsets[phrase_indices, None] + np.arange(length)
        ]
        term_freqs = np.diff(postings.offsets)[term_ids]
        for row_slice in iter_bounded_slices(
            term_freqs.min(axis=1) * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            rows, starts = _intersect_postings(
                postings,
                term_ids[row_slice],
                np.argsort(term_freqs[row_slice], axis=1),
                slop,
            )
            rows, starts, ends = _match_terms_in_order(
                postings, term_ids[row_slice], rows, starts, slop
            )
            yield np.stack([phrase_indices[row_slice][rows], starts, ends])


def _intersect_postings(
    postings: _Postings, term_ids: np.ndarray, freq_order: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase rows and starts where every term occurs at most ``slop`` words after its expected position."""
    rarest_terms = term_ids[np.arange(len(term_ids)), freq_order[:, 0]]
    rows, entry_indices = expand_ranges(
        postings.offsets[rarest_terms], np.diff(postings.offsets)[rarest_terms]
    )
    starts = (
        postings.entries[entry_indices]
        - (rarest_terms[rows] << 32)
        - freq_order[rows, 0]
    )[:, None] - np.arange(slop + 1)
    rows, starts = np.divmod(
        np.unique((rows[:, None] << 32 | starts)[starts >= 0]), 1 << 32
    )
    for offsets in freq_order.T[1:]:
        expected_positions = starts + offsets[rows]
        within_slop = (
            postings.next_position(term_ids[rows, offsets[rows]], expected_positions)
            <= expected_positions + slop
        )
        rows = rows[within_slop]
        starts = starts[within_slop]
    return rows, starts


def _match_terms_in_order(
    postings: _Postings,
    term_ids: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Return the rows, starts and ends of the candidates whose terms occur in order within ``slop``."""
    ends = starts
    for offset, terms in enumerate(term_ids.T):
        positions = postings.next_position(terms[rows], ends)
        within_slop = positions <= starts + offset + (slop if offset else 0)
        rows = rows[within_slop]
        starts = starts[within_slop]
        ends = positions[within_slop] + 1
    return rows, starts, ends
