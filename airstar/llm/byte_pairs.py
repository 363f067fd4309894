"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each Spark partition.

Each word starts as one row per byte. A recursive query joins the rows to the merge table and merges each word's
leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins token ids to their bytes and concatenates them
in order. Each task caches word encodings to avoid recomputing them, and no shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import compress, count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from airstar.llm.blocks import (
    to_struct_array,
    iter_bounded_slices,
    broadcast,
    expand_ranges,
    lengths_to_offsets,
    release_memory,
    iter_text_blocks,
    with_struct_fields,
)
from airstar.llm.corpus import select_id_and_text, read_documents

# Pre-tokenization pattern of the public 50k byte-level vocabularies, with the most common alternative first.
SPLIT_PATTERN = (
    r""" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use a heap instead.
MAX_QUERY_WORD_BYTES = 256

_TEXT_BLOCK_BYTES = 2 * 1024 * 1024
_ROWS_PER_QUERY = 250_000
_MAX_REMEMBERED_BYTES = 8 * 1024 * 1024

# Each row holds the token at bytes [start, stop) and the next token's id. A merge drops the pair's left row, replaces
# its right row with the merged token, and updates the previous row's next_id. Rank, start and stop are bit-packed so
# that min() selects the leftmost lowest-rank pair.
_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, rank, is_final) AS (
    SELECT word, start, start + 1, id, next_id, rank, false
    FROM word_bytes LEFT JOIN merges ON id = left_id AND next_id = right_id
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(rank * 4294967296 + start * 65536 + stop) AS pair
            FROM tokens WHERE rank IS NOT NULL GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged_id, ((pair >> 16) & 65535)::INT AS pair_start,
                   (pair & 65535)::INT AS pair_middle
            FROM lowest
        ), contracted AS (
            SELECT word,
                   CASE WHEN start = pair_middle THEN pair_start ELSE start END AS start,
                   stop,
                   CASE WHEN tokens.start = pair_middle THEN merged_id ELSE id END AS id,
                   CASE WHEN stop = pair_start THEN merged_id ELSE next_id END AS next_id,
                   merged_id IS NULL AS is_final
            FROM tokens LEFT JOIN chosen USING (word)
            WHERE NOT tokens.is_final AND tokens.start IS DISTINCT FROM pair_start
        )
        SELECT word, start, stop, id, next_id, rank, is_final
        FROM contracted LEFT JOIN merges ON id = left_id AND next_id = right_id
    )
)
SELECT word, id FROM tokens WHERE is_final ORDER BY word, start
"""

_DECODE_SQL = """
SELECT document, list(piece ORDER BY position) AS pieces
FROM token_rows LEFT JOIN pieces USING (id)
GROUP BY document
"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    ``ranks`` maps each token to its id, which is also its merge priority. ``merges`` lists all mergeable token pairs.
    """

    ranks: dict[bytes, int]
    merges: pa.Table
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            ranks,
            pa.table(list(columns), names=["left_id", "right_id", "rank"]),
            pattern,
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line. Defaults to the 50k vocabulary in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls.of(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )


class Codec:
    """Per-task BPE encoder and decoder with its own DuckDB connection and cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        pieces = pa.table(
            {
                "id": pa.array(self._ranks.values(), pa.int32()),
                "piece": list(self._ranks),
            }
        )
        self._database.from_arrow(pieces).create("pieces")
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._forget()

    def close(self) -> None:
        self._database.close()
        self._forget()
        release_memory()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._remembered_bytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        get_word_index = self._word_numbers.__getitem__
        words_per_text = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        word_indices = [
            np.fromiter(map(get_word_index, words), np.int32, len(words))
            for words in words_per_text
        ]
        self._learn(
            [
                word.encode()
                for word in islice(self._word_numbers, len(self._word_ids), None)
            ]
        )
        words = self._word_ids.take(np.concatenate(word_indices))
        return pa.ListArray.from_arrays(
            words.offsets.take(
                lengths_to_offsets([len(indices) for indices in word_indices])
            ),
            words.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                self._decode_part(ids[batch])
                for batch in iter_bounded_slices(lengths, _ROWS_PER_QUERY)
            ]
        )

    def _forget(self) -> None:
        self._word_numbers, self._word_ids = defaultdict(count().__next__), pa.array(
            [], pa.list_(pa.int32())
        )
        self._remembered_bytes = 0

    def _learn(self, words: list[bytes]) -> None:
        lengths = np.array([len(word) for word in words], np.int64)
        encoded = [
            self._encode_words(words[batch], lengths[batch])
            for batch in iter_bounded_slices(lengths, _ROWS_PER_QUERY)
        ]
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        self._remembered_bytes += lengths.sum()

    def _encode_words(self, words: list[bytes], lengths: np.ndarray) -> pa.ListArray:
        """Encode words, bypassing the merge query for those that are already a single token or are too long."""
        skip_query = np.fromiter(map(self._ranks.__contains__, words), bool) | (
            lengths > MAX_QUERY_WORD_BYTES
        )
        query_tokens = self._contract(
            list(compress(words, ~skip_query)), lengths[~skip_query]
        )
        heap_tokens = pa.array(
            [merge_by_heap(word, self._ranks) for word in compress(words, skip_query)],
            query_tokens.type,
        )
        return pa.concat_arrays([query_tokens, heap_tokens]).take(
            np.argsort(np.argsort(skip_query, kind="stable"))
        )

    def _contract(self, words: list[bytes], lengths: np.ndarray) -> pa.ListArray:
        word_indices, starts = expand_ranges(np.zeros_like(lengths), lengths)
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_ids = np.where(starts + 1 < lengths[word_indices], np.roll(ids, -1), -1)
        columns = {
            "word": word_indices.astype(np.int32),
            "start": starts.astype(np.int32),
            "id": ids,
            "next_id": next_ids,
        }
        tokens = self._query(_MERGE_SQL, "word_bytes", columns)
        offsets = lengths_to_offsets(
            np.bincount(tokens["word"].to_numpy(), minlength=len(words))
        )
        return pa.ListArray.from_arrays(offsets, tokens["id"].combine_chunks())

    def _decode_part(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        doc_indices = np.repeat(
            np.arange(len(ids), dtype=np.int32), pc.list_value_length(ids).fill_null(0)
        )
        columns = {
            "document": doc_indices,
            "position": np.arange(len(flat_ids), dtype=np.int32),
            "id": flat_ids,
        }
        decoded = self._query(_DECODE_SQL, "token_rows", columns)
        doc_bytes = pa.chunked_array(
            [*pc.binary_join(decoded["pieces"], b"").chunks, pa.array([b""])]
        )
        result_indices = pc.index_in(
            np.arange(len(ids), dtype=np.int32), decoded["document"].combine_chunks()
        )
        return doc_bytes.take(
            result_indices.fill_null(decoded.num_rows)
        ).combine_chunks()

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return pa.table(self._database.sql(sql))


def merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same BPE merges as the SQL query using a min-heap, in time nearly linear in word length."""
    if word in ranks:
        return [ranks[word]]
    stops = list(range(1, len(word) + 1))
    starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (rank := ranks.get(word[starts[boundary] : stops[boundary]]))
            is not None
        ):
            heapq.heappush(heap, (rank, starts[boundary], boundary, stops[boundary]))

    for boundary in range(len(word)):
        push_pair(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stops[start] == boundary and stops[boundary] == stop:
            stops[start], stops[boundary], starts[stop] = stop, None, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column, without special tokens. Null or empty text produces an empty array.

    If ``decode`` is true, the same task also decodes the ids into a binary ``decoded`` column.
    """
    vocabulary_broadcast = broadcast(docs.sparkSession, vocabulary)
    schema = "token_ids array<int>" + (", decoded binary" if decode else "")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary_broadcast.value)) as codec:
            for texts in batches:
                for ids in map(
                    codec.encode, iter_text_blocks(texts, _TEXT_BLOCK_BYTES)
                ):
                    yield to_struct_array(
                        {"token_ids": ids}
                        | ({"decoded": codec.decode(ids)} if decode else {})
                    )

    return with_struct_fields(docs, arrow_udf(encode, schema)("text"), schema)


def with_decoded_bytes(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is empty for a null or empty array, and null if any id is null or out of vocabulary.
    """
    vocabulary_broadcast = broadcast(df.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary_broadcast.value)) as codec:
            yield from map(codec.decode, batches)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def tokenize_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded bytes."""
    return with_token_ids(select_id_and_text(docs), vocabulary, decode=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return tokenize_with_digests(
        read_documents(spark, data_dir), Vocabulary.load()
    ).drop("token_ids")
