"""Heuristic quality filters, backed by a table of per-document metrics and failure bitmasks.

Text is scanned once to build the metrics table. Policy evaluation and rule ablations read only that table.
The rules follow those published for Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020).

Texts are never truncated, and duplicate rows get identical results. Extra columns pass through unless overwritten
by an output column of the same name. Empty input produces empty output.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.abusive_words import ENGLISH_INSULTS
from tillbook.llm.arrays import encode_row_keys, sum_segments
from tillbook.llm.frames import (
    with_arrow_columns,
    apply_preserving_columns,
    sql_literal,
)
from tillbook.llm.words import Words, split_words, encode_utf8
from tillbook.workspace import new_temp_path

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_cut_lines": "lines that end in an ellipsis",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_abusive_words": "words on the list of abusive ones, whatever their case and punctuation",
    "n_undecodable": "replacement characters, which a failed decoding leaves behind",
}

# Failure condition per rule. Position determines the rule's bit, so append new rules to keep stored bitmasks valid.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_lines > 30 * n_lines",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "garbled": "100 * n_undecodable > word_chars",
    "abusive": "n_abusive_words >= 2 AND 200 * n_abusive_words >= n_words",
}

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "◦", "▪", "●"))
ELLIPSES = (b"...", "…".encode())

REPEAT_WINDOW = 3


def get_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A set of rules that a document must pass. Bump `version` when the policy changes to keep results traceable."""

    version: str
    rules: tuple[str, ...]

    @property
    def rejects(self) -> str:
        """SQL predicate on the metrics table that matches documents failing this policy."""
        return f"(failures & {get_rule_mask(self.rules)}) != 0"


BASE_POLICY = QualityPolicy("v1", ("too_short", "repetitive"))
STRUCTURAL_POLICY = QualityPolicy(
    "v2", tuple(rule for rule in RULES if rule != "abusive")
)
CURRENT_POLICY = QualityPolicy("v3", (*STRUCTURAL_POLICY.rules, "abusive"))
POLICIES = (BASE_POLICY, STRUCTURAL_POLICY, CURRENT_POLICY)


def evaluate_rules(
    docs: DataFrame, abusive_words: Sequence[str] = ENGLISH_INSULTS
) -> DataFrame:
    """Add the `MEASUREMENTS` columns and a `failures` bitmask of the `RULES` that each document fails.

    Rows are evaluated independently. Null or empty text has all-zero metrics and fails only `too_short`.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    metrics = with_arrow_columns(
        docs,
        lambda texts: _compute_text_metrics(encode_utf8(texts), abusive_words),
        ["text"],
        schema,
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {get_rule_mask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return derive_columns(metrics, failures=bitmask_sql)


def write_quality_metrics(
    docs: DataFrame,
    path: str | None = None,
    abusive_words: Sequence[str] = ENGLISH_INSULTS,
) -> DataFrame:
    """Write each row's `doc_id`, metrics and `failures` as Parquet to a new `path`, and return the written table."""
    path = path or new_temp_path(docs.sparkSession, "quality-ledger")
    metrics = evaluate_rules(docs, abusive_words).select(
        "doc_id", *MEASUREMENTS, "failures"
    )
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a `kept` flag and the `policy` version to each document."""
    return derive_columns(
        metrics, kept=f"NOT {policy.rejects}", policy=sql_literal(policy.version)
    )


def compute_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each `policy` and `rule`, count failing documents and the documents and words regained by removing the rule.

    Metrics are pre-aggregated by failure bitmask, so additional policies add negligible cost.
    """
    failure_counts = metrics.groupBy("failures").agg(
        *named(documents="count(*)", words="sum(n_words)")
    )
    policy_rules_sql = ", ".join(
        f"struct({sql_literal(policy.version)}, '{rule}', {get_rule_mask(policy.rules)}L, {get_rule_mask([rule])}L)"
        for policy in policies
        for rule in policy.rules
    )
    exploded = failure_counts.selectExpr(
        "*", f"inline(array({policy_rules_sql})) AS (policy, rule, mask, bit)"
    )
    return exploded.groupBy("policy", "rule").agg(
        *named(
            kept_documents="sum(if((failures & mask) = 0, documents, 0))",
            failing_documents="sum(if((failures & bit) != 0, documents, 0))",
            regained_documents="sum(if((failures & mask) = bit, documents, 0))",
            regained_words="sum(if((failures & mask) = bit, words, 0))",
        )
    )


def drop_rejected(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    abusive_words: Sequence[str] = ENGLISH_INSULTS,
) -> DataFrame:
    """Filter to documents that satisfy `policy`, in a single pass with no shuffle."""
    return apply_preserving_columns(
        docs,
        lambda df: apply_policy(evaluate_rules(df, abusive_words), policy).filter(
            "kept"
        ),
    )


def _compute_text_metrics(texts: list[bytes], abusive_words: Sequence[str]) -> dict:
    words = split_words(texts)

    def sum_per_document(vocabulary_values: pa.Array) -> np.ndarray:
        return sum_segments(
            vocabulary_values.to_numpy(zero_copy_only=False)[words.codes], words.bounds
        )

    normalized_words = pc.utf8_lower(pc.ascii_trim(words.vocabulary, punctuation))
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_document(pc.utf8_length(words.vocabulary)),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_bullet_lines": [
            sum(line.lstrip().startswith(BULLETS) for line in lines)
            for lines in lines_per_doc
        ],
        "n_cut_lines": [
            sum(line.rstrip().endswith(ELLIPSES) for line in lines)
            for lines in lines_per_doc
        ],
        "n_letter_words": sum_per_document(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": sum_per_document(pc.utf8_is_upper(words.vocabulary)),
        "n_abusive_words": sum_per_document(
            pc.is_in(normalized_words, pa.array(abusive_words, normalized_words.type))
        ),
        "n_undecodable": [text.count("\ufffd".encode()) for text in texts],
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.windows(REPEAT_WINDOW)
    keys = encode_row_keys([ngrams.owners, *ngrams.columns])
    order = np.argsort(keys)
    equal_to_next = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = ngrams.first_words[
        order[np.concatenate([equal_to_next, equal_to_next + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return sum_segments(is_repeated, words.bounds)
