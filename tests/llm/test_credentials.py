"""Tests for secret scanning. All keys, passwords and addresses here are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.llm import credentials, queries
from tests.llm.samples import EDGE_CASE_ROWS

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
TOKEN = "q7Zp2Lk9Xw4Rt8Bn3Vm6Yc1Hd5Jf0Gs/Ua+EoIiT"


def scan(text: str, reach: int = credentials.MAX_LINK_DISTANCE) -> list[dict]:
    return credentials._scan_secrets(reach, pa.array([text])).to_pylist()[0]


def parts(text: str, reach: int = credentials.MAX_LINK_DISTANCE) -> list[tuple]:
    return [
        (s["kind"], text[s["start"] : s["end"]], s["credential"])
        for s in scan(text, reach)
    ]


def reference_scan(text: str) -> list[tuple]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, regex, group, min_length in rules
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *'=:" 😀',
    "token",
    "API_Key",
    "ſecret",
    "AKIA",
    "0123456789AB",
    "abc123" * 2,
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "user=bob ", "\n\n"]), max_size=16).map(
        "".join
    )
)
def test_strong_spans_match_reference_scan(text):
    spans = [(span["kind"], span["start"], span["end"]) for span in scan(text)]
    assert [
        span for span in spans if span[0] in credentials.STRONG_KINDS
    ] == reference_scan(text)


@pytest.mark.parametrize(
    "text",
    [
        TOKEN,
        "user = bob",
        "pwd: h4x!",
        "user = bob, see https://wiki.example/start",
        f"https://video.example/watch {TOKEN}",
        f"user = bob\n\n{TOKEN}",
        f"[first]\nuser = bob\n[second]\n{TOKEN}",
        f"user = bob {'far ' * 100}{TOKEN}",
        "token=token: abcdefgh",
    ],
)
def test_unlinked_weak_matches_are_not_reported(text):
    assert parts(text) == []


def test_links_complementary_parts_into_credentials():
    text = f"é {ACCESS_KEY} {TOKEN}\n\npostgres://ann:s3!x@db.example:5432/app\n\nsecret=lonely1"
    assert parts(text) == [
        ("access", ACCESS_KEY, 1),
        ("secret", TOKEN, 1),
        ("identifier", "ann", 2),
        ("secret", "s3!x", 2),
        ("endpoint", "db.example:5432/app", 2),
        ("assign", "secret=lonely1", None),
    ]


def test_max_link_distance_is_inclusive():
    text = f"user=bob{' ' * 10}{TOKEN}"
    assert (len(parts(text, reach=10)), len(parts(text, reach=9))) == (2, 0)


def test_linking_scales_to_large_credential_dump():
    assert len(scan("user=bob pwd=h4x! " * 30_000)) == 60_000


def test_report_matches_reference_scan_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.secret_scan(spark, data_dir).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        spans = reference_scan(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_find_secrets_handles_edge_cases_and_preserves_columns(
    odd_docs, no_docs, corpus
):
    result_df = credentials.find_secrets(odd_docs)
    assert result_df.columns == odd_docs.columns
    assert [row.secrets for row in result_df.collect()] == [[]] * len(EDGE_CASE_ROWS)
    assert credentials.find_secrets(no_docs).collect() == []
    [[span]] = credentials.find_secrets(corpus("é" * 3_000_000 + ACCESS_KEY)).first()[
        -1:
    ]
    assert (span.start, span.end) == (3_000_000, 3_000_020)


@pytest.mark.parametrize("user", ["ann", "ann" * 100], ids=["short user", "long user"])
def test_url_user_and_password_have_no_length_limit(user):
    # A fake 1,000-character token.
    token = TOKEN[:25] * 40
    assert parts(f"https://{user}:{token}@git.example/app") == [
        ("identifier", user, 1),
        ("secret", token, 1),
        ("endpoint", "git.example/app", 1),
    ]
