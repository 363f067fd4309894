"""Test secret scanning. All keys and passwords here are fake and grant no access."""

import random
import string

import pytest

from airstar.llm.secret_scan import (
    SecretScanner,
    build_identifier_dictionary,
    scan_secrets,
    with_secrets,
)
from tests.llm.documents import (
    make_edge_case_documents,
    column,
    documents,
    prose,
    sha256,
)

HEX = "0123456789abcdef01234567"
SETTINGS_SNIPPET = """def connect(options):
    client = StorageClient(region=options.region, timeout=options.timeout)
    client.headers["Authorization"] = "Bearer {}"
    return client.open_session(retries=options.max_retries)
"""
NON_SECRET_NAMES = [
    "your_access_token_placeholder",
    "DEFAULT_AUTHORIZATION_HEADER",
    "getCurrentSessionCredentials",
    "production-database-password",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "options_region_max_retries",
]


def random_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def identifiers(spark):
    return build_identifier_dictionary(documents(spark, [prose(n) for n in range(20)]))


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 API_Key\" :  'abc.de'", [("assign", 2, 21)]),
        ("password=short apikey=123456", [("assign", 15, 28)]),
        ("secret: token : abcdefg", []),
        ("password\t= abcdefg, toKen=abcdefg", []),
        (f"token={HEX}", [("assign", 0, 30), ("hex", 6, 30)]),
        (f"{HEX[:-1]} {HEX.upper()} g{HEX}f", [("hex", 50, 75)]),
        ("AKIA" + "X" * 15 + " xAKIA" + "X" * 16, [("access", 21, 41)]),
    ],
)
def test_detects_known_secret_patterns(identifiers, text, spans):
    assert [
        span[:3]
        for span in SecretScanner(identifiers).spans(text)
        if span[0] != "novel"
    ] == spans


@pytest.mark.parametrize(
    "surroundings",
    [SETTINGS_SNIPPET, prose(1) + " the key is {} " + prose(2), "auth {}"],
)
def test_flags_random_strings_but_not_identifiers_after_sensitive_keywords(
    identifiers, surroundings
):
    scanner = SecretScanner(identifiers)
    start = surroundings.index("{}")
    for key in (
        random_key(seed, length) for seed in range(20) for length in (16, 40, 400)
    ):
        assert [span[:3] for span in scanner.spans(surroundings.format(key))] == [
            ("novel", start, start + len(key))
        ]
    for name in (
        NON_SECRET_NAMES if surroundings == SETTINGS_SNIPPET else NON_SECRET_NAMES[:-1]
    ):
        assert scanner.spans(surroundings.format(name)) == []


def test_assignment_span_includes_name_but_min_length_applies_to_value(identifiers):
    access_key = "AKIA" + "X" * 16
    text = f"password = 'short', Secret : '{access_key}'"
    matches = [
        (kind, text[start:end])
        for kind, start, end, _ in SecretScanner(identifiers).spans(text)
        if kind != "novel"
    ]
    assert matches == [("assign", f"Secret : '{access_key}"), ("access", access_key)]


def test_novelty_distinguishes_assigned_key_from_placeholder(identifiers):
    kinds = [
        [span[0] for span in SecretScanner(identifiers).spans(f"token={value}")]
        for value in (random_key(0), NON_SECRET_NAMES[0])
    ]
    assert kinds == [["assign", "novel"], ["assign"]]


def test_novelty_requires_sensitive_context_and_flags_repeated_keys(identifiers):
    scanner = SecretScanner(identifiers)
    key = random_key(0)
    assert scanner.spans(f"the checksum of this picture is {key}") == []
    assert [span[0] for span in scanner.spans(f"key {key} and again key {key}")] == [
        "novel",
        "novel",
    ]


def test_dictionary_learns_corpus_identifiers_but_not_leaked_secrets(
    spark, identifiers
):
    secret_text = f"key {random_key(1)}"
    identifier_text = "key zwoxquarf_blivjunkt"
    learned_identifiers = build_identifier_dictionary(
        documents(spark, ["zwoxquarf and blivjunkt", *[secret_text] * 50])
    )
    assert SecretScanner(identifiers).spans(identifier_text) and not SecretScanner(
        learned_identifiers
    ).spans(identifier_text)
    assert SecretScanner(learned_identifiers).spans(secret_text)


def test_report_counts_and_lists_spans(spark, tmp_path):
    texts = [None, f"key {random_key(2)} token={HEX}", " " * 300_000 + HEX]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(scan_secrets(spark, tmp_path).collect()) == [
        (0, 0, 0, 0, sha256(""), "", 0),
        (
            1,
            1,
            0,
            1,
            sha256("assign:37:67,hex:43:67"),
            "novel:4:36,assign:37:67,hex:43:67,novel:43:67",
            2,
        ),
        (2, 0, 0, 1, sha256("hex:300000:300024"), "hex:300000:300024", 0),
    ]


def test_finds_no_secrets_in_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert (
        column(with_secrets(docs_df, build_identifier_dictionary(docs_df)), "secrets")
        == [[]] * docs_df.count()
    )
