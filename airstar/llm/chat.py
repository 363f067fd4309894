"""Format conversations for training, with a loss mask and attachment metadata.

Turns are shuffled once, sorted by Spark and streamed through the chat template. Very long conversations are partitioned
into segments of turns (``stretch``) and emitted as multiple chunks (``piece``), so no single task or row has to hold
an entire conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, named_struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstar.llm.blocks import BLOCK_BYTES
from airstar.llm.chat_template import (
    TokenEstimator,
    Transcript,
    parse_turns,
    typed_parts,
    unescape,
)
from airstar.operators.joins import join_lookup
from airstar.runtime import materialize_as_table

TURNS_PER_SEGMENT = 1024
CHUNK_CHARS = 1024 * 1024

_CHUNK_SCHEMA = """conv_id bigint, stretch bigint, piece bigint, text string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<position: bigint, type: string, uri: string, tokens: bigint>>, expanded_tokens bigint"""
_AUDIT_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
_LAST_SEGMENT_ID = 2**63 - 1
_ROWS_PER_BATCH = 256


def text_content(text: Column | str) -> Column:
    """Build the ``content`` array for a turn with a single text part."""
    return array(named_struct(lit("type"), lit("text"), lit("text"), text))


def format_conversations(
    turns: DataFrame,
    costs: TokenEstimator = TokenEstimator(),
    stretch_turns: int = TURNS_PER_SEGMENT,
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, content)`` rows as chunks that form the chat in ``(stretch, piece)`` order.

    ``content`` is an array of structs with a ``type`` (text, image, audio or document) and any of ``text``, ``uri``,
    ``width``, ``height``, ``seconds`` and ``pages``. Each chunk has ``loss_spans`` covering the assistant's text, one
    ``attachments`` entry per placeholder, and an ``expanded_tokens`` count estimated with ``costs``. A chunk ends after
    the turn that brings its length to ``piece_chars``, or when the turn number reaches a multiple of ``stretch_turns``.
    Most conversations fit in one chunk.

    Duplicate rows are kept as separate turns. Null turn numbers sort last, and ties are broken by role, then content.
    Null roles, contents, parts and texts are treated as empty. A part of unknown type is treated as a document if it
    has a ``uri``, and as text otherwise. Rows with a null ``conv_id`` are grouped into one conversation.
    """
    sorted_turns = (
        turns.select(
            col("conv_id").cast("bigint").alias("conv_id"),
            _segment_id(stretch_turns).alias("stretch"),
            "turn",
            coalesce("role", lit("")).alias("role"),
            "content",
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "content")
    )
    return _map_rows(
        sorted_turns,
        partial(_format_chunks, costs=costs, piece_chars=piece_chars),
        _CHUNK_SCHEMA,
    )


def audit_formatting(
    turns: DataFrame,
    stretch_turns: int = TURNS_PER_SEGMENT,
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Format conversations and compute audit metrics for each using only its formatted text and loss mask.

    ``turns_sha256`` hashes each turn's role and content, both newline-terminated. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Hashing is sequential, so the chunks of multi-segment conversations are repartitioned by
    ``conv_id`` and streamed through one task. Single-segment conversations are audited without this extra shuffle.
    """
    turns, segment_id = turns.select("conv_id", "turn", "role", "content"), _segment_id(
        stretch_turns
    )
    conv_flags = turns.groupBy("conv_id").agg(
        (F.min(segment_id) < F.max(segment_id)).alias("is_long")
    )
    long_conv_ids = materialize_as_table(conv_flags.where("is_long").select("conv_id"))

    def format_subset(how: str) -> DataFrame:
        selected_turns = join_lookup(
            turns, long_conv_ids, ["conv_id"], by="turn", how=how
        )
        return format_conversations(
            selected_turns, stretch_turns=stretch_turns, piece_chars=piece_chars
        )

    long_conv_chunks = (
        format_subset("left_semi")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch", "piece")
    )
    return _map_rows(format_subset("left_anti"), _audit_chunks, _AUDIT_SCHEMA).union(
        _map_rows(long_conv_chunks, _audit_chunks, _AUDIT_SCHEMA)
    )


def _segment_id(stretch_turns: int) -> Column:
    return coalesce(expr(f"turn DIV {stretch_turns}"), lit(_LAST_SEGMENT_ID))


def _format_chunks(
    turns: Iterator[dict], costs: TokenEstimator, piece_chars: int
) -> Iterator[dict]:
    for (conv_id, segment_id), segment_turns in groupby(
        turns, key=itemgetter("conv_id", "stretch")
    ):
        for chunk_index, transcript in enumerate(
            _build_transcripts(segment_turns, costs, piece_chars)
        ):
            yield {
                "conv_id": conv_id,
                "stretch": segment_id,
                "piece": chunk_index,
                "text": transcript.text,
                "loss_spans": transcript.loss_spans,
                "attachments": transcript.attachments,
                "expanded_tokens": transcript.expanded_tokens,
            }


def _build_transcripts(
    turns: Iterator[dict], costs: TokenEstimator, piece_chars: int
) -> Iterator[Transcript]:
    transcript = Transcript(costs)
    for turn in turns:
        if transcript.length >= piece_chars:
            yield transcript
            transcript = Transcript(costs)
        transcript.add_turn(turn["role"], typed_parts(turn["content"]))
    yield transcript


def _audit_chunks(pieces: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_chunks in groupby(pieces, key=itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        summary = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        for chunk in conv_chunks:
            summary["formatted_chars"] += len(chunk["text"])
            for role, content in parse_turns(chunk["text"]):
                summary["n_turns"] += 1
                turns_hash.update(f"{role}\n{content}\n".encode())
            for span in chunk["loss_spans"]:
                loss_text = unescape(chunk["text"][span["start"] : span["end"]])
                summary["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield summary | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, materializing only a small batch as Python objects at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results, buffered_chars = [], 0
        for result in func(
            row for sub_batch in sub_batches for row in sub_batch.to_pylist()
        ):
            results.append(result)
            buffered_chars += sum(
                len(value) for value in result.values() if isinstance(value, str)
            )
            if buffered_chars >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_partition, schema)
