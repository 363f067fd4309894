"""Vectorized tokenization of text blocks into flat arrays of words or hashed character n-grams."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airstar.llm.blocks import lengths_to_offsets, sum_segments

_CHUNK_CHARS = 256 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], char_class: str) -> TokenizedTexts:
        """Tokenize texts into maximal runs of bytes matching the regex ``char_class``, which must not match a space."""
        in_class = bytes(
            re.fullmatch(char_class, chr(byte)) is not None for byte in range(256)
        )
        joined = b" ".join([b"", *texts, b""])
        in_word = np.frombuffer(joined.translate(in_class), bool)
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        packed = joined.translate(
            None, bytes(byte for byte in range(256) if not in_class[byte])
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(packed),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one number or flag per vocabulary entry, over the words of each text."""
        return sum_segments(
            vocab_values.to_numpy(zero_copy_only=False)[self.ids],
            self.offsets,
            np.int64,
        )


def count_hashed_ngrams(
    texts: pa.Array, categories: str, lengths: range, bits: int
) -> CsrMatrix:
    """Count each text's lower-cased character n-grams, hashed into ``2 ** bits`` buckets.

    Words consist of characters in the major Unicode ``categories``, such as ``L`` for letters. An n-gram may include
    a leading or trailing word boundary but never spans words, so long texts can be processed in chunks.
    """
    if len(texts) > 1 or texts.nbytes <= _CHUNK_CHARS:
        return _count_ngrams(texts.to_pylist(), categories, lengths, bits)
    totals = np.zeros(1 << bits, np.int64)
    for chunk in re.finditer(rf".{{1,{_CHUNK_CHARS}}}\S*", texts[0].as_py(), re.DOTALL):
        counts = _count_ngrams([chunk[0]], categories, lengths, bits)
        totals[counts.columns] += counts.values
    columns = np.flatnonzero(totals)
    return CsrMatrix(lengths_to_offsets([len(columns)]), columns, totals[columns])


def _count_ngrams(
    texts: list[str], categories: str, lengths: range, bits: int
) -> CsrMatrix:
    code_points = _normalize_code_points(
        "".join(f" {text} " for text in texts), categories
    )
    row_starts = (
        np.arange(
            len(texts) + 1,
            dtype=np.uint32 if len(texts) << bits < 1 << 32 else np.uint64,
        )
        << bits
    )
    row_prefixes = np.repeat(row_starts[:-1], [len(text) + 2 for text in texts])
    keys = [
        (row_prefixes[: len(hashes)] | hashes >> (32 - bits))[is_valid]
        for hashes, is_valid in _hash_ngrams(code_points, lengths)
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return CsrMatrix(
        np.searchsorted(unique_keys, row_starts),
        (unique_keys & ((1 << bits) - 1)).astype(np.intp),
        counts,
    )


def _normalize_code_points(text: str, categories: str) -> np.ndarray:
    """Return lower-cased code points, with word separators mapped to 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]


def _hash_ngrams(
    code_points: np.ndarray, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the n-gram hash at every position and a mask of the valid n-grams."""
    in_word = code_points != 0
    hashes = np.full(len(code_points), _HASH_MULTIPLIER)
    within_word = np.ones(len(code_points), bool)
    for length in range(1, lengths[-1] + 1):
        last_chars = code_points[length - 1 :]
        hashes = hashes[: len(last_chars)]
        within_word = within_word[: len(last_chars)]
        hashes = (hashes ^ (hashes >> 15) ^ last_chars) * _HASH_MULTIPLIER
        if length > 2:
            within_word = within_word & in_word[length - 2 : -1]
        if length in lengths:
            yield hashes, (
                within_word
                if length > 2
                else in_word[: len(last_chars)] | in_word[length - 1 :]
            )


@dataclass(frozen=True)
class CsrMatrix:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, matrices: list[CsrMatrix]) -> CsrMatrix:
        arrays = [
            (np.diff(matrix.offsets), matrix.columns, matrix.values)
            for matrix in matrices
        ]
        lengths, columns, values = map(np.concatenate, zip(*arrays, strict=True))
        return cls(lengths_to_offsets(lengths), columns, values)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def row_totals(self) -> np.ndarray:
        return sum_segments(self.values, self.offsets)

    def transposed(self, num_columns: int) -> CsrMatrix:
        order = np.argsort(self.columns, kind="stable")
        return CsrMatrix(
            lengths_to_offsets(np.bincount(self.columns, minlength=num_columns)),
            self.rows[order],
            self.values[order],
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix one column at a time, so that working memory does not grow with its width."""
        columns = self.columns.astype(np.intp, copy=False)
        values = self.values.astype(dense.dtype, copy=False)
        return np.stack(
            [
                sum_segments(column[columns] * values, self.offsets)
                for column in dense.T
            ],
            axis=1,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
