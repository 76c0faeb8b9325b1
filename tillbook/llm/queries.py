"""Corpus reports. Each takes a SparkSession and a corpus folder, and returns one row per input row unless noted."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.llm import mixing, quality
from tillbook.llm.abusive_words import ENGLISH_INSULTS, learn_abusive_words
from tillbook.llm.captures import (
    assemble_captures,
    extract_header_field,
    resolve_revisits,
)
from tillbook.llm.decontamination import find_overlaps
from tillbook.llm.labelers import VALIDATED_PII_TYPES
from tillbook.llm.line_templates import remove_recurring_lines
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.near_duplicates import find_near_duplicate_groups
from tillbook.llm.personal_data import find_personal_data
from tillbook.llm.secret_scan import GENERIC_KINDS, find_secrets
from tillbook.llm.tables import has_table, read_table
from tillbook.llm.warc import read_records, write_archives
from tillbook.workspace import materialize_table, new_temp_path

# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matched items and a contamination flag."""
    overlaps = find_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_columns = named(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return overlaps.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated", "longest_match"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credentials and verdict counts, using `source` as owner and `doc_id` as repository."""
    findings = find_secrets(
        read_table(spark, folder, "documents"),
        owner=F.col("source"),
        repository=F.col("doc_id"),
    )
    verdict_counts = {
        f"n_{verdict}": _count_spans("secrets", f"span.verdict = '{verdict}'")
        for verdict in ("live", "example")
    }
    summary = _summarize_spans(
        "secrets", GENERIC_KINDS, f"span.kind IN {tuple(GENERIC_KINDS)}"
    )
    return findings.select("doc_id", *summary, *named(**verdict_counts))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 80% word-bigram similarity and flag the representative of each cluster."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to `output`, then report how each page is stored using only those files."""
    output = output or new_temp_path(spark, "archives")
    write_archives(
        read_table(spark, folder, "pages"),
        output,
        captured_at=datetime.now(timezone.utc),
    )
    captures = resolve_revisits(
        assemble_captures(read_records(spark, output, payloads=False))
    )

    def extract_page_id(metadata_col: str) -> str:
        return (
            f"bigint({extract_header_field(f'get({metadata_col}, 0).head', 'page-id')})"
        )

    return captures.select(
        *named(page_id=extract_page_id("metadata")),
        "original.payload_bytes",
        "original.payload_digest",
        "response.record_type",
        *named(
            refers_to=f"if(response.record_type = 'revisit', {extract_page_id('original.metadata')}, NULL)"
        ),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    cleaned = remove_recurring_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped_lines", "text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: what validates for certain, and what the trained classifier adds."""
    findings = find_personal_data(read_table(spark, folder, "documents"))
    return findings.select(
        "doc_id",
        *_summarize_spans("personal_data", VALIDATED_PII_TYPES, "span.certain"),
    )


def get_abusive_words(docs: DataFrame, folder: str) -> tuple[str, ...]:
    """Return `ENGLISH_INSULTS` plus abusive words learned from the folder's `labels` table, if it exists."""
    if not has_table(docs.sparkSession, folder, "labels"):
        return ENGLISH_INSULTS
    return ENGLISH_INSULTS + learn_abusive_words(
        docs, read_table(docs.sparkSession, folder, "labels")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main metrics, failure bitmask and results under the base and current policies."""
    evaluated = quality.apply_policy(_build_quality_metrics(spark, folder))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = derive_columns(evaluated, base_failed=quality.BASE_POLICY.rejects)
    return verdicts.select(
        "doc_id", *metric_columns, "base_failed", "kept", "policy", "failures"
    )


def quality_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per quality policy and rule, counting documents that fail the rule and those it alone rejects."""
    return quality.compute_ablations(_build_quality_metrics(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix the same size as the corpus."""
    sized_docs = mixing.add_sampling_columns(read_table(spark, folder, "documents"))
    sizes = materialize_table(sized_docs.select("doc_id", "source", "size", "draw"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.apply_plan(sizes, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _build_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return quality.write_quality_metrics(
        docs, abusive_words=get_abusive_words(docs, folder)
    )


def _summarize_spans(
    spans_col: str, base_kinds: Iterable[str], base_condition: str
) -> list[Column]:
    """Build summary columns: a count per base kind, a SHA-256 of the base spans and a serialized list of all spans."""
    serialize_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return named(
        **{
            f"n_{kind}": _count_spans(
                spans_col, f"span.kind = '{kind}' AND {base_condition}"
            )
            for kind in base_kinds
        },
        base_sha256=f"sha2({serialize_spans(f'filter({spans_col}, span -> {base_condition})')}, 256)",
        spans=serialize_spans(spans_col),
    )


def _count_spans(spans_col: str, condition: str) -> str:
    return f"bigint(size(filter({spans_col}, span -> {condition})))"
