"""Secret detection using known patterns and a compression-based novelty score.

A candidate is a long string shortly after a keyword such as "password". Its novelty is the compressed size it adds to
the surrounding text, per character, using zstandard with a dictionary of common identifiers. Names and placeholders
consist of substrings the compressor has already seen, so they compress well. Random keys do not, and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, desc, sha2, transform

from airstar.llm.blocks import apply_text_kernel, iter_text_blocks, to_utf8_bytes
from airstar.llm.corpus import read_documents
from airstar.llm.tokens import TokenizedTexts


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose full match is reported if its single capture group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
NOVEL_KIND = "novel"

# Keywords that may precede a credential.
SENSITIVE_KEYWORD_PATTERN = r"(?i:password|passwd|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|cookie|session)"

# Common parts of identifiers and placeholders in code and config files.
CODE_IDENTIFIERS = """
    access account address admin application authentication authorization change changeme client config configuration
    connection credentials current database default development dummy encryption environment example expiration factory
    generate handler header identifier insert internal manager message parameter password placeholder private production
    provider public redacted refresh replace request response sample secret server service session settings signature
    storage string testing timeout token username validate value variable your
""".split()

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
_BLOCK_HEADER_BYTES = 3
_TEXT_BLOCK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for compression-based novelty scoring.

    A candidate has at least ``min_length`` characters and a sensitive keyword in the preceding ``reach`` characters.
    It is compressed with ``context`` characters from either side, and reported if it adds at least ``threshold`` bytes
    per character.
    """

    min_length: int = 16
    reach: int = 40
    context: int = 512
    threshold: float = 0.74


class SecretScanner:
    """Scans texts for secrets one at a time, reusing a single compressor."""

    def __init__(self, identifiers: bytes, novelty: NoveltyConfig = NoveltyConfig()):
        self._novelty = novelty
        self._candidate = re.compile(
            rf"[A-Za-z0-9+/_-]{{{novelty.min_length},}}={{0,2}}"
        )
        dictionary = zstandard.ZstdCompressionDict(
            identifiers, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Pin the parameters: a compression level would pick its strategy by dictionary size, shifting all scores.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTLAZY2,
            min_match=4,
            search_log=6,
            window_log=17,
            chain_log=17,
            hash_log=17,
        )
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def spans(self, text: str) -> list[tuple[str, int, int, float | None]]:
        """Return ``(kind, start, end, novelty)`` spans by start, then detector order. A string may match several kinds."""
        spans = [
            (rule.kind, *match.span(), None)
            for rule in SECRET_PATTERNS
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[1]) >= rule.min_length
        ]
        for start, end in self._candidates(text):
            if (cost := self.cost(text, start, end)) >= self._novelty.threshold:
                spans.append((NOVEL_KIND, start, end, cost))
        return sorted(spans, key=lambda span: span[1])

    def cost(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a span adds, ignoring copies of it in the context."""
        candidate = text[start:end]
        context_chars = self._novelty.context
        context = (
            (
                text[end : end + context_chars]
                + text[max(0, start - context_chars) : start]
            )
            .replace(candidate, "")
            .encode()
        )
        # Flush the block after the context so that the candidate cannot affect how the context is encoded.
        stream = self._compressor.compressobj(size=len(context) + len(candidate))
        stream.compress(context)
        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        compressed = stream.compress(candidate.encode()) + stream.flush()
        return (len(compressed) - _BLOCK_HEADER_BYTES) / len(candidate)

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._candidate.finditer(text):
            if re.search(
                SENSITIVE_KEYWORD_PATTERN,
                text[max(0, match.start() - self._novelty.reach) : match.start()],
                re.ASCII,
            ):
                yield match.span()


def build_identifier_dictionary(docs: DataFrame, size: int = 4096) -> bytes:
    """Build a compression dictionary of the ``size`` most frequent identifiers, followed by ``CODE_IDENTIFIERS``.

    Only word-like alphabetic tokens are counted, so a key leaked in many documents stays out of the dictionary.
    """
    counts = docs.select("text").mapInArrow(
        _count_identifiers, "identifier binary, seen bigint"
    )
    ranked = (
        counts.groupBy("identifier")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(desc("seen"), "identifier")
    )
    top_identifiers = [bytes(row.identifier) for row in ranked.take(size)]
    built_in = [
        convert_case(word).encode()
        for convert_case in (str.upper, str.title, str.lower)
        for word in CODE_IDENTIFIERS
    ]
    # Put frequent identifiers last: matches near the end of the dictionary are the cheapest to encode.
    return b"_".join([*reversed(top_identifiers), *built_in])


def with_secrets(
    docs: DataFrame, identifiers: bytes, novelty: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, with end-exclusive code point offsets. A null text has no spans."""
    prefilter_pattern = "|".join(
        [SENSITIVE_KEYWORD_PATTERN, *(rule.pattern for rule in SECRET_PATTERNS)]
    )

    def scan(texts: pa.Array) -> dict:
        scanner = SecretScanner(identifiers, novelty)
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, prefilter_pattern), texts, ""
        ).to_pylist()
        return {
            "secrets": pa.array(
                [scanner.spans(text) if text else [] for text in candidate_texts],
                pa.list_(_SPAN_TYPE),
            )
        }

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
    return apply_text_kernel(docs, scan, schema, block_bytes=_TEXT_BLOCK_BYTES)


def _count_identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_blocks(batch["text"], _TEXT_BLOCK_BYTES):
            words = TokenizedTexts.split(to_utf8_bytes(texts), "[A-Za-z]")
            counts = pa.record_batch(
                {
                    "identifier": words.vocabulary.cast(pa.binary()),
                    "seen": np.bincount(words.ids),
                }
            )
            yield counts.filter(
                pc.match_substring_regex(counts["identifier"], "^[A-Za-z][a-z]{3,14}$")
            )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern-matched spans, and all detected spans."""
    docs = read_documents(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return with_secrets(docs, build_identifier_dictionary(docs)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        F.size(filter_by_kind(NOVEL_KIND)).cast("bigint").alias("n_novel"),
    )
