"""All credentials in these tests are synthetic and grant no access."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, create_documents_df, table
from tillbook.llm.secret_scan import find_secrets, redact_secrets


def make_fake_secret(label, length=32):
    return hashlib.sha256(label.encode()).hexdigest()[:length]


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(docs_df):
    return [
        row["secrets"]
        for row in collect_sorted(
            find_secrets(docs_df, F.lit("one owner"), F.col("doc_id"))
        )
    ]


def test_generic_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_key",
        "to\u212aen",
        "passwd",
        "=",
        " : ",
        '"',
        "😀 ",
        "AKIA",
        "TEST0FAKE",
        "0123abcdef12",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 500_000,
        *("".join(rng.choices(fragments, k=size)) for size in [*range(200), 50_000]),
    ]
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in collect_secrets(create_documents_df(spark, texts))
    ]
    assert actual == [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_specific_credential_formats(spark):
    value = make_fake_secret("value").upper()
    texts = {
        "vendor": f"use ghp_{value} here",
        "web_token": f"cookie eyJ{value}.eyJ{value}.{value}",
        "bearer": f"Authorization: Bearer {value}",
        "url_password": f"db://someone:{value}@db.example.com",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{value}{value}\n-----END",
    }
    assert [
        [span["kind"] for span in spans]
        for spans in collect_secrets(create_documents_df(spark, texts.values()))
    ] == [[kind] for kind in texts]


def test_owner_count_distinguishes_examples_from_leaks(spark):
    occurrences_by_secret = {
        make_fake_secret("tutorial"): [
            ("ann", "a"),
            ("bo", "a"),
            (None, None),
            (None, None),
        ],
        make_fake_secret("leak"): [("cy", f"repository {i % 7}") for i in range(300)],
        make_fake_secret("contractor"): [("ann", "a"), ("bo", "b")],
        "changeme": [("di", "a")],
    }
    rows = [
        (f"secret={secret}", *occurrence)
        for secret, occurrences in occurrences_by_secret.items()
        for occurrence in occurrences
    ]
    docs_df = table(spark, "text string, user string, project string", rows).withColumn(
        "doc_id", F.lit(1)
    )
    actual = {
        (row["text"], span["n_owners"], span["n_repositories"], span["verdict"])
        for row in collect_sorted(
            find_secrets(docs_df, F.col("user"), F.col("project"))
        )
        for span in row["secrets"]
    }
    expected_verdicts = [
        (3, 3, "example"),
        (1, 7, "live"),
        (2, 2, "shared"),
        (1, 1, "placeholder"),
    ]
    assert actual == {
        (f"secret={secret}", *verdict)
        for secret, verdict in zip(occurrences_by_secret, expected_verdicts)
    }


def test_redaction_masks_leaks_and_preserves_key_names_and_examples(spark):
    leak = make_fake_secret("leak")
    example = make_fake_secret("tutorial")
    texts = [
        f"😀 token='{leak}' or {example}, {leak}",
        f"try {example}",
        example,
        "password: changeme",
        "",
        None,
    ]
    scanned_df = find_secrets(
        create_documents_df(spark, texts),
        owner=F.col("doc_id"),
        repository=F.col("doc_id"),
    )

    def collect_redacted_texts(**options):
        return [
            row["text"] for row in collect_sorted(redact_secrets(scanned_df, **options))
        ]

    assert collect_redacted_texts() == [
        f"😀 token='[secret]' or {example}, [secret]",
        *texts[1:],
    ]
    assert collect_redacted_texts(verdicts=["example", "placeholder"], mask="*")[
        1:
    ] == ["try *", "*", "password: *", "", None]
    assert collect_redacted_texts(verdicts=[]) == texts
