"""End-to-end tests of the reports and pipeline on Parquet inputs. All texts, addresses and credentials are synthetic."""

import hashlib
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import collect_sorted, generate_text, table
from tests.support import assert_rows_equal, submit_jobs
from tillbook.llm import queries

FOOTER = "All rights reserved."
TEXTS = [
    *(f"{generate_text(200, seed)}\n{FOOTER}" for seed in range(5)),
    generate_text(200, 1).upper(),
    f"{generate_text(200, 2)} and more",
    f"{generate_text(20, 100)} {generate_text(80, 6)}",
    f"{generate_text(20, 100)} {generate_text(400, 7)}",
    f"é a@example.com token={'a1' * 12}",
    None,
]
REPORTS = [
    queries.benchmark_overlap,
    queries.secret_spans,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.personal_data_spans,
    queries.quality_verdicts,
    queries.source_mix,
    corpus_pipeline.run,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "only", len(text or "")) for doc_id, text in enumerate(TEXTS)
    ]
    docs_df = table(
        spark, "doc_id bigint, text string, source string, n_chars bigint", rows
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = table(
        spark,
        "item_id bigint, text string",
        [(9, generate_text(20, 100)), (10, generate_text(13, 100))],
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    futures = submit_jobs(
        spark,
        {
            report: partial(
                lambda query: collect_sorted(query(spark, str(folder))), report
            )
            for report in REPORTS
        },
    )
    return lambda report: [tuple(row.values()) for row in futures[report].result()]


def test_benchmark_overlap(reports):
    assert reports(queries.benchmark_overlap)[7:11:3] == [
        (7, 100, 20, 2, sha256("10,9"), True, 20),
        (10, 0, 0, 0, sha256(""), False, 0),
    ]


def test_secret_spans(reports):
    spans = "assign:16:46,hex:22:46"
    assert reports(queries.secret_spans)[9:] == [
        (9, 1, 0, 1, sha256(spans), spans, 0, 0),
        (10, 0, 0, 0, sha256(""), "", 0, 0),
    ]


def test_personal_data_spans(reports):
    assert reports(queries.personal_data_spans)[9] == (
        9,
        1,
        0,
        0,
        0,
        sha256("email:2:15"),
        "email:2:15",
    )


def test_near_duplicates(reports):
    assert reports(queries.near_duplicates)[5:8] == [
        (5, 199, 1, False),
        (6, 201, 2, False),
        (7, 99, 7, True),
    ]


def test_deduplicated_lines(reports):
    assert reports(queries.deduplicated_lines)[0] == (0, 2, 1, generate_text(200, 0))


def test_quality_verdicts(reports):
    assert [row[6:8] for row in reports(queries.quality_verdicts)[4:6]] == [
        (False, True),
        (False, False),
    ]
    assert reports(queries.quality_verdicts)[10] == (
        10,
        0,
        0,
        0,
        0,
        0,
        True,
        False,
        "v3",
        1,
    )


def test_single_source_is_sampled_exactly_once(reports):
    assert all(
        sampled == size and target == total
        for _, size, total, target, sampled, *_ in reports(queries.source_mix)
    )


def test_pipeline_applies_all_stages(reports):
    expected_texts = {
        0: TEXTS[0],
        **{seed: generate_text(200, seed) for seed in range(1, 5)},
        8: f"[…] {generate_text(400, 7)}",
    }
    assert reports(corpus_pipeline.run) == [
        (doc_id, text, "only", len(text), 0) for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize("count", [0, 90])
def test_archived_pages_match_reference_sql(spark, tmp_path, count):
    rows = [
        (90 - i, None, [None, "é" * 49, "é" * 50, "x" * (80 + i)][i % 4])
        for i in range(count)
    ]
    pages_df = table(spark, "page_id bigint, url string, html string", rows)
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("payload", "digest", "original")}
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = (
        duckdb.connect()
        .register("pages", pages_df.toArrow())
        .sql(queries.ARCHIVED_PAGES_SQL)
        .to_arrow_table()
    )
    assert_rows_equal(queries.archived_pages(spark, str(tmp_path)), expected)
