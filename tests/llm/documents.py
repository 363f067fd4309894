"""Builders for small DataFrames of synthetic documents."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = """score Lang_Pred secrets size shard slot key lost_keys other_id n_lines n_dropped fingerprint component_id
    _salt n_words quality segment token_ids decoded toxic draw""".split()


def prose(seed: int, words: int = 80, letters: str = "abcdefghijklmnop") -> str:
    """Generate sentences of random words, about a third of which are short and frequent."""
    rng = random.Random(seed)

    def generate_word() -> str:
        length = rng.choice((2, 3, 5, 6, 7, 8))
        return "".join(rng.choices(letters if length > 3 else letters[:4], k=length))

    return " ".join(
        generate_word() + ("." if i % 10 == 9 else "") for i in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\r\n\x0b\x0c",
    "a",
    "two words",
    "12 34",
    "\x00\x1c\x85\xa0 ",
    "İß ǅ É é́ 😀 漢字 don't 'll",
    "x" * 30_000,
    prose(0, 60_000).replace(". ", ".\n"),
]


def documents(spark: SparkSession, texts: Sequence[str | None] | dict) -> DataFrame:
    """Create a documents DataFrame, with ids starting at 0 or taken from the keys if ``texts`` is a dict."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", "web", text and len(text) or 0)
            for doc_id, text in id_text_pairs
        ],
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, a duplicate row, nulls in every column, and extra columns.

    Each extra column holds its own name.
    """
    rows = [
        (doc_id, text, "en", "web", 1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100, prose(1), None, None, None)] * 2 + [
        (None, prose(2), "fr", "web", 1),
        (None,) * 5,
    ]
    extra_columns = [lit(name).alias(name) for name in (*COLLIDING_COLUMNS, "with.dot")]
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(3)
        .select("*", *extra_columns)
    )


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()
