"""Test secret detection, classification and redaction. All credentials in this module are fake."""

import hashlib
import re

from rowtide.llm.queries import document_secrets
from rowtide.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    make_documents,
    prose,
    read_rows,
    write_tables,
)
from tests.support import to_multiset, to_dicts, to_mapping

HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUPFORTESTS01"


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_reference(spark, small_tables, tmp_path):
    texts = [
        f'\U0001f600 ToKeN" :  "{HEX_SECRET}" {FAKE_ACCESS_KEY}{FAKE_ACCESS_KEY}',
        f"apikey={FAKE_ACCESS_KEY}",
        FAKE_ACCESS_KEY[:-1],
        HEX_SECRET[:23],
        HEX_SECRET[:24],
    ]
    texts += [
        "token=token: abcdef",
        "secret=12345 passwd=123456",
        "toKen=abcdef",
        "password=\nabcdef",
    ]
    texts += [
        f"{prose(1, 100_000)} API_KEY='abc.def'",
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in read_rows(small_tables)),
    ]
    expected = {}
    for doc_id, spans in enumerate(reference_spans(text or "") for text in texts):
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [
            sum(span[2] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected[doc_id] = (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )
    actual = document_secrets(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    )
    assert {row[0]: row[1:6] for row in to_multiset(actual)} == expected


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f"é token = '{HEX_SECRET}'",
        f"{HEX_SECRET}api_key={FAKE_ACCESS_KEY}",
        "x://token=abcdef:made-up@db.test",
    ]
    base_spans = [
        "assign:2:43,hex:11:43",
        "hex:0:33,assign:32:60,access:40:60",
        "assign:4:16",
    ]
    actual = document_secrets(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    ).toArrow()
    digests = [
        hashlib.sha256(formatted_spans.encode()).hexdigest()
        for formatted_spans in base_spans
    ]
    assert to_mapping(actual, "doc_id", "base_sha256") == dict(enumerate(digests))
    assert to_mapping(actual, "doc_id", "spans") == {
        0: base_spans[0],
        1: base_spans[1],
        2: f"{base_spans[2]},url_password:17:24",
    }


def test_detects_additional_secret_formats(spark):
    cases = {
        "service_token": ("key {} end", "ghp_" + "MadeUpForTests" * 2),
        "bearer": ("Authorization: Bearer {}", "made.up.for-the.tests"),
        "url_password": ("postgres://user:{}@db.test/x", "made-up"),
        "private_key": (
            "-----BEGIN TEST PRIVATE KEY-----\n{}-----END",
            "MadeUpForTests\n" * 4,
        ),
    }
    rows = to_dicts(
        scan_secrets(
            create_df(
                spark,
                make_documents(
                    template.format(value) for template, value in cases.values()
                ),
            )
        )
    )
    actual = {
        secret["kind"]: row["document"]["text"][secret["start"] : secret["end"]]
        for row in rows
        for secret in row["secrets"]
    }
    assert actual == {kind: value for kind, (_, value) in cases.items()}


def make_secret_ownership_corpus():
    multi_owner_rows = [
        {"doc_id": n, "text": f"see {FAKE_ACCESS_KEY}", "source": f"owner {n % 5}"}
        for n in range(10)
    ]
    single_owner_rows = [
        {"doc_id": n, "text": f"é token = {HEX_SECRET}. Bye", "source": None}
        for n in range(10, 50)
    ]
    weak_password_rows = [
        {"doc_id": 50, "text": "password=aaabbb", "source": f"owner {n}"}
        for n in range(6)
    ] * 2
    return [
        {**row, "n_chars": -1}
        for row in [
            *multi_owner_rows,
            *single_owner_rows,
            *weak_password_rows,
            {"doc_id": 51},
        ]
    ]


def test_classifies_example_secrets_by_owner_count_not_occurrence_count(
    spark, as_if_large
):
    rows = to_dicts(scan_secrets(create_df(spark, make_secret_ownership_corpus())))
    assert len(rows) == len(make_secret_ownership_corpus())
    secrets = [secret for row in rows for secret in row["secrets"]]
    assert {
        (secret["kind"], secret["repositories"], secret["owners"], secret["verdict"])
        for secret in secrets
    } == {
        ("access", 10, 5, "example"),
        ("assign", 40, 1, "live"),
        ("hex", 40, 1, "live"),
        ("assign", 6, 6, "weak"),
    }


def test_redacts_all_secrets_except_examples(spark):
    redacted = redact_secrets(
        create_df(spark, make_secret_ownership_corpus())
    ).toArrow()
    assert to_multiset(redacted, "doc_id", "source") == to_multiset(
        create_df(spark, make_secret_ownership_corpus()), "doc_id", "source"
    )
    assert to_mapping(
        redacted.group_by(["text", "n_chars"]).aggregate([]), "text", "n_chars"
    ) == {
        f"see {FAKE_ACCESS_KEY}": -1,
        "é token = [REDACTED] Bye": 24,
        "password=[REDACTED]": 19,
        None: -1,
    }
