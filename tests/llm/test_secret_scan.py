"""Tests for secret scanning and redaction. All credentials and hosts in this file are fake."""

import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import collect_by_doc_id, create_docs_df
from votegaps.llm import queries
from votegaps.llm.secret_scan import redact_secrets, scan_secrets

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
STRONG_PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_RANDOM_TOKEN = "MadeUp0" * 5 + "x/Y+z"

PROXIMITY_CASES = [
    (
        f"😀 {FAKE_ACCESS_KEY}\n{FAKE_RANDOM_TOKEN}",
        [("access", FAKE_ACCESS_KEY), ("random_word", FAKE_RANDOM_TOKEN)],
    ),
    (
        f"{FAKE_RANDOM_TOKEN}{' ' * 300}{FAKE_ACCESS_KEY}",
        [("random_word", FAKE_RANDOM_TOKEN), ("access", FAKE_ACCESS_KEY)],
    ),
    (f"{FAKE_RANDOM_TOKEN}{' ' * 301}{FAKE_ACCESS_KEY}", [("access", FAKE_ACCESS_KEY)]),
    (f"{FAKE_ACCESS_KEY}\n \n{FAKE_RANDOM_TOKEN}", [("access", FAKE_ACCESS_KEY)]),
    (
        f"[one]\n{FAKE_ACCESS_KEY}\n[two]\n{FAKE_RANDOM_TOKEN}",
        [("access", FAKE_ACCESS_KEY)],
    ),
    (f"checksum: {FAKE_RANDOM_TOKEN} {FAKE_RANDOM_TOKEN}", []),
    ("user: ana\nhost = db.example.test", []),
    ("pwd=h!dden", []),
    (f"https://example.test/a?v={FAKE_RANDOM_TOKEN} https://example.test/b", []),
    (
        "Server=db.example.test:1433;Uid=ana;Pwd=h!ddén;",
        [
            ("host", "db.example.test:1433"),
            ("account", "ana"),
            ("passphrase", "h!ddén"),
        ],
    ),
    (
        "postgres://ana:h1dden@db.example.test/votes",
        [
            ("url_user", "ana"),
            ("url_password", "h1dden"),
            ("url", "db.example.test/votes"),
        ],
    ),
    (
        'client_id: "app-7", password: "abcdefgh"',
        [("account", "app-7"), ("assign", "abcdefgh")],
    ),
]


def reference_strong_spans(text):
    matches = (
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(matches)]


def test_strong_spans_match_reference_regexes(spark, corpus_dir, corpus):
    result = queries.secret_scan(spark, corpus_dir)
    actual = collect_by_doc_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert actual.keys() == corpus.keys()
    for doc_id, (*counts, digest, spans) in actual.items():
        expected = reference_strong_spans(corpus[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in STRONG_PATTERNS
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))
    assert any(spans for *_, spans in actual.values())


def test_assignment_spans_start_at_keyword_and_sort_by_start_offset(spark, tmp_path):
    texts = [
        f'😀 Token = "{"0f" * 12}" secret=short',
        f"{FAKE_ACCESS_KEY}SECRET: abcdef user=ana",
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    strong_spans = ["assign:2:35,hex:11:35", "access:0:26,assign:20:34"]
    assert collect_by_doc_id(
        queries.secret_scan(spark, str(tmp_path)), "base_sha256", "spans"
    ) == {
        0: (sha256(strong_spans[0].encode()).hexdigest(), strong_spans[0]),
        1: (
            sha256(strong_spans[1].encode()).hexdigest(),
            f"{strong_spans[1]},account:40:43",
        ),
    }


@pytest.fixture(scope="module")
def linked(spark):
    return collect_by_doc_id(
        scan_secrets(
            create_docs_df(spark, enumerate(text for text, _ in PROXIMITY_CASES))
        ),
        "spans",
    )


@pytest.mark.parametrize("case", range(len(PROXIMITY_CASES)))
def test_weak_candidates_require_nearby_complementary_match_in_same_scope(linked, case):
    text, expected = PROXIMITY_CASES[case]
    assert [
        (span.kind, text[span.start : span.end]) for span in linked[case]
    ] == expected


def test_matches_in_same_config_section_link_at_any_distance(spark):
    lines = f"id ASIA{'MADEUP00' * 2}\naws_session_token = {'Zz9' * 270}\n"
    key = f"aws_secret_access_key = {FAKE_RANDOM_TOKEN}\n"
    linked_texts = [
        f"[profile one]\n{lines}{key}",
        f"Notes\n[one]\r\n{key}{'# note ' * 99}\n{lines}",
    ]
    unlinked_texts = [
        f"[one]\n{lines}[two]\n{key}",
        f"[one]\n{lines}\n{key}",
        f"[one]\n\n{lines}{key}",
    ]
    redacted = collect_by_doc_id(
        redact_secrets(create_docs_df(spark, enumerate(linked_texts + unlinked_texts))),
        "text",
    )
    assert [FAKE_RANDOM_TOKEN in redacted[n] for n in range(5)] == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_redacts_only_secrets_and_identifiers(spark):
    cases = [
        (
            f'é😀 token = "{"0f" * 20}" ü {FAKE_ACCESS_KEY}',
            'é😀 token = "[REDACTED]" ü [REDACTED]',
        ),
        (f"{FAKE_ACCESS_KEY}{'0f' * 20}é", "[REDACTED]é"),
        (
            "ftp://ana:h1ddén@example.test/é",
            "ftp://[REDACTED]:[REDACTED]@example.test/é",
        ),
        ("nothing: to hide", "nothing: to hide"),
        (None, None),
    ]
    docs = create_docs_df(spark, enumerate(before for before, _ in cases))
    redacted = redact_secrets(docs.withColumn("n_chars", length("text").cast("long")))
    expected = {n: (after, after and len(after)) for n, (_, after) in enumerate(cases)}
    assert collect_by_doc_id(redacted, "text", "n_chars") == expected
    assert not any(collect_by_doc_id(scan_secrets(redacted), "spans").values())


def test_redacts_duplicate_documents_with_many_secrets(spark):
    docs = create_docs_df(spark, [(None, f"é {'ab' * 12}\n" * 30_000)] * 2)
    assert [row.text for row in redact_secrets(docs).collect()] == [
        "é [REDACTED]\n" * 30_000
    ] * 2
