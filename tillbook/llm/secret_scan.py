"""Scan text for credentials and distinguish leaks from examples by their number of distinct owners.

Tutorial keys are copied by many unrelated owners, whereas a real key appears only in its owner's repositories.
Candidates are hashed inside the scan task, so no shuffle or intermediate table contains a plaintext secret.

Texts are never truncated, and duplicate rows get identical results. Extra columns pass through unless overwritten
by an output column of the same name. Empty input produces empty output.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    with_arrow_columns,
    join_findings,
    sql_literal,
)
from tillbook.llm.spans import replace_spans
from tillbook.operators.relational import join_skewed
from tillbook.workspace import materialize_table

# Maps each credential kind to (regex, minimum secret length). The last capture group is the secret, and the
# reported span starts at the first capture group.
GENERIC_KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SPECIFIC_KINDS = {
    "vendor": (
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+)",
        24,
    ),
    "web_token": (
        r"(?:^|[^A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)",
        40,
    ),
    "bearer": (r"(Bearer) +([A-Za-z0-9+/_.=~-]+)", 20),
    "url_password": (r"://[^\s/:@]+:([^\s/@]+)@", 6),
    "private_key": (r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]*)", 64),
}
KINDS = GENERIC_KINDS | SPECIFIC_KINDS

# Secrets with at least this many distinct owners are classified as published examples.
MIN_EXAMPLE_OWNERS = 3

# Verdicts for secrets that may still be valid, and the replacement text used to redact them.
LEAK_VERDICTS = ("live", "shared")
MASK = "[secret]"

# A value is treated as a placeholder if it matches this pattern or its per-character entropy is below the minimum.
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|xxxx|123456",
    re.I,
)
_MIN_ENTROPY = 2.5

_CANDIDATE_SCHEMA = "kind: string, start: int, end: int, secret_start: int, secret_hash: string, random: boolean"


def find_candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Return each match's `document`, `owner`, `repository`, `kind`, span offsets, `secret_hash` and `random` flag."""
    texts = docs.select(
        "text",
        *named(document=DOCUMENT_KEY),
        owner.alias("owner"),
        repository.alias("repository"),
    )
    scanned = with_arrow_columns(
        texts, _scan_texts, ["text"], f"candidates array<struct<{_CANDIDATE_SCHEMA}>>"
    )
    return scanned.selectExpr("document", "owner", "repository", "inline(candidates)")


def classify_secrets(
    candidates: DataFrame, min_example_owners: int = MIN_EXAMPLE_OWNERS
) -> DataFrame:
    """Compute exact `n_owners`, `n_repositories` and `n_occurrences` counts and a `verdict` per `secret_hash`.

    The first matching verdict applies: `example` if widely copied, `placeholder` if it does not look random, `live`
    if it has one owner, and otherwise `shared`. Null owners count as one owner, and an owner's null repositories as
    one repository. Counts are aggregated in stages to avoid skew, even if a secret is in a third of all documents.
    """
    per_repository = candidates.groupBy(
        "secret_hash", "random", "owner", "repository"
    ).count()
    per_owner = per_repository.groupBy("secret_hash", "random", "owner").agg(
        *named(n_repositories="count(*)", n_occurrences="sum(count)")
    )
    per_secret = per_owner.groupBy("secret_hash", "random").agg(
        *named(
            n_owners="count(*)",
            n_repositories="sum(n_repositories)",
            n_occurrences="sum(n_occurrences)",
        )
    )
    verdict_conditions = {
        "example": f"n_owners >= {min_example_owners}",
        "placeholder": "NOT random",
        "live": "n_owners = 1",
    }
    return derive_columns(
        per_secret, verdict=first_matching_label(verdict_conditions, "shared")
    ).drop("random")


def find_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
) -> DataFrame:
    """Add a `secrets` array to each document, sorted by start offset and then by `KINDS` order.

    Each entry has `kind`, `start`, `end`, `secret_start` (the offset of the value, after any key name),
    `secret_hash`, `n_owners`, `n_repositories` and `verdict`. Matches of different kinds may overlap. Null text
    yields an empty array.
    """
    candidates = materialize_table(find_candidates(docs, owner, repository))
    classified = join_skewed(
        candidates, classify_secrets(candidates, min_example_owners), ["secret_hash"]
    )
    rank_sql = f"array_position(array{tuple(KINDS)}, kind)"
    secret_sql = "struct(kind, start, end, secret_start, secret_hash, n_owners, n_repositories, verdict) AS secret"
    findings = classified.groupBy("document").agg(
        *named(
            secrets=f"sort_array(collect_set(struct(start, {rank_sql}, {secret_sql})))"
        )
    )
    return join_findings(
        docs, derive_columns(findings, secrets="secrets.secret")
    ).withColumn("secrets", F.nvl("secrets", F.array()))


def redact_secrets(
    found: DataFrame, verdicts: Collection[str] = LEAK_VERDICTS, mask: str = MASK
) -> DataFrame:
    """Replace secrets in `text` with `mask` if `find_secrets` assigned them one of `verdicts`.

    Key names are preserved. By default, so are examples and placeholders, since tutorials need them. Overlapping
    secrets share one mask, and null text stays null. `secrets` is dropped because redaction invalidates its offsets.
    """
    verdict_filter = " OR ".join(
        ["false", *(f"secret.verdict = {sql_literal(verdict)}" for verdict in verdicts)]
    )
    span_sql = "named_struct('start', secret.secret_start, 'end', secret.end)"
    spans_sql = (
        f"transform(filter(secrets, secret -> {verdict_filter}), secret -> {span_sql})"
    )
    return derive_columns(found, text=replace_spans("text", spans_sql, mask)).drop(
        "secrets"
    )


def _scan_texts(texts: pa.Array) -> dict:
    """Prefilter texts with one linear-time pass of the combined regex, then run each pattern on the few that match."""
    match_flags = pc.match_substring_regex(
        texts, "|".join(pattern for pattern, _ in KINDS.values())
    ).to_pylist()
    return {
        "candidates": [
            list(_iter_matches(texts[i].as_py())) if has_match else []
            for i, has_match in enumerate(match_flags)
        ]
    }


def _iter_matches(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in KINDS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            secret_start, end = match.span(match.lastindex)
            if len(secret := text[secret_start:end]) >= min_length:
                secret_hash = hashlib.sha256(secret.encode()).hexdigest()
                yield kind, match.start(
                    1
                ), end, secret_start, secret_hash, _looks_random(secret)


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return (
        entropy >= _MIN_ENTROPY
        and not value.isalpha()
        and not _PLACEHOLDER_PATTERN.search(value)
    )
