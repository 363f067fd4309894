"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from contextlib import closing

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airstar.llm import byte_pairs
from airstar.llm.byte_pairs import (
    Codec,
    Vocabulary,
    merge_by_heap,
    tokenize_documents,
    with_decoded_bytes,
    with_token_ids,
)
from tests.compare import assert_same_rows
from tests.llm.documents import make_edge_case_documents, column, prose, sha256
from tests.rows import make_df, read_table

# The pre-tokenization regex published with the vocabulary.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECES = [
    "'",
    "s",
    "ll",
    "re",
    "S",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "7",
    "½",
    "é",
    "漢",
    "😀",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(PIECES) | st.characters(exclude_categories=["Cs", "Cn"])
).map("".join)


def make_reference_encoding(vocabulary):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_reference_encoding(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    with closing(Codec(vocabulary)) as bpe_codec:
        yield bpe_codec


@given(st.lists(TEXTS, min_size=1))
@settings(deadline=None, max_examples=60)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(4))
def test_sql_and_heap_merge_leftmost_lowest_rank_pair_with_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randrange(2, 6))).encode() for _ in range(40)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    vocabulary = Vocabulary.of({token: rank for rank, token in enumerate(tokens)})
    words = [
        "".join(rng.choices("aab", k=length)) for length in [*range(1, 40), 256, 257]
    ] + ["a" * 9]
    expected = list(map(make_reference_encoding(vocabulary).encode_ordinary, words))
    with closing(Codec(vocabulary)) as codec:
        assert codec.encode(pa.array(words)).to_pylist() == expected
    assert [
        merge_by_heap(word.encode(), vocabulary.ranks) for word in words
    ] == expected


def test_word_cache_eviction_does_not_change_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MAX_REMEMBERED_BYTES", 600)
    for text in map(prose, (1, 2, 1, 3, 2)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary.of({b"a": 0})


def test_decodes_edge_case_token_ids(spark, vocabulary):
    token_id_lists = [None, [], [vocabulary.ranks[b"\xc3"]], [0, -1], [None]]
    df = make_df(
        spark, "doc_id int, token_ids array<int>", list(enumerate(token_id_lists))
    )
    assert column(with_decoded_bytes(df, vocabulary), "decoded") == [
        b"",
        b"",
        b"\xc3",
        None,
        None,
    ]


def test_tokenizes_edge_case_documents(spark, vocabulary, library):
    docs = make_edge_case_documents(spark)
    rows = (
        with_token_ids(docs, vocabulary, decode=True)
        .select("text", "token_ids", "decoded")
        .fillna("")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        ids == library.encode_ordinary(text) and decoded == text.encode()
        for text, ids, decoded in rows
    )


def test_sample_corpus_matches_tiktoken(spark, sample_dir, library):
    encoded = [
        (doc, library.encode_ordinary(doc["text"]))
        for doc in read_table(sample_dir, "documents")
    ]
    expected = [
        (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in encoded
    ]
    assert_same_rows(tokenize_documents(spark, sample_dir), expected)
