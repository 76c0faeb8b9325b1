"""Contract tests for how operators and pipeline stages handle nulls, duplicates, extra columns and empty tables."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_text, table
from tests.support import get_selected_params, submit_jobs
from tillbook.llm import frames, mixing, quality
from tillbook.llm.decontamination import find_overlaps
from tillbook.llm.line_templates import remove_recurring_lines
from tillbook.llm.personal_data import find_personal_data, redact
from tillbook.llm.secret_scan import find_secrets
from tillbook.llm.url_filter import build_index, classify_urls

# Column names that collide with the operators' internal columns or that require quoting.
EXTRA_COLUMNS = [
    *"document _document Record original row leaf line lines count node component kind start end value".split(),
    *"owner source_key threshold epochs bucket _key_hash span cut number a.b".split(),
    "odd ` name",
]
# The email address and token are synthetic.
TEXT = f"{generate_text(60, 1)} someone@example.com token=abc123def"
ROWS = [
    *[(1, TEXT, "a", "http://a.example/")] * 2,
    (1, generate_text(60, 2), None, None),
    (None, generate_text(60, 3), "b", ""),
    (2, None, "a", "x"),
    (3, "", "b", "x"),
    (None, None, None, None),
]


def _apply_mix_plan(docs):
    sizes_df = mixing.add_sampling_columns(docs)
    return mixing.apply_plan(
        sizes_df, mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(docs, [1]))
    )


def _apply_url_rules(docs):
    rules_df = table(
        docs.sparkSession,
        "host string, path string, verdict string",
        [("example", "/", "block")],
    )
    return classify_urls(docs, build_index(rules_df))


# Each entry pairs an operator with one of its output columns.
ANNOTATORS = {
    "overlaps": (
        lambda docs: find_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id")),
        "n_hit",
    ),
    "secrets": (
        lambda docs: find_secrets(docs, F.col("source"), F.col("url")),
        "secrets",
    ),
    "urls": (_apply_url_rules, "verdict"),
    "lines": (remove_recurring_lines, "n_dropped_lines"),
    "personal data": (find_personal_data, "personal_data"),
    "quality": (quality.evaluate_rules, "n_words"),
    "mixing": (_apply_mix_plan, "taken"),
}
STAGES = dict(corpus_pipeline.STAGES) | {
    "redaction": lambda spark, docs, corpus_dir: redact(docs)
}
EXPECTED_ROW_COUNTS = dict(
    quality_rules=4,
    line_dedup=7,
    near_dedup=6,
    decontamination=6,
    source_mixing=4,
    redaction=7,
)


def create_edge_case_df(spark, rows, *conflicting_columns):
    docs = table(spark, "doc_id bigint, text string, source string, url string", rows)
    return docs.withColumns(
        {name: F.lit(name) for name in (*EXTRA_COLUMNS, *conflicting_columns)}
    )


@pytest.fixture(scope="module")
def annotated(spark, request):
    def run_operator(name):
        operator, output_column = ANNOTATORS[name]
        return [
            operator(create_edge_case_df(spark, rows, output_column)).toArrow()
            for rows in (ROWS, [])
        ]

    return submit_jobs(
        spark,
        {
            name: partial(run_operator, name)
            for name in get_selected_params(request, "operator")
        },
    )


@pytest.fixture(scope="module")
def staged(spark, request, tmp_path_factory):
    """Run the selected stages with broadcasting disabled to simulate a large corpus."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(
        spark, "item_id bigint, text string", [(1, generate_text(20, 3))]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")

    def run_stage(name):
        input_dfs = [
            create_edge_case_df(
                spark, rows, "kept", "n_words", "size", "overlaps", "n_lines"
            )
            for rows in (ROWS, [])
        ]
        return input_dfs[0].columns, *(
            STAGES[name](spark, docs, str(corpus_dir)).toArrow() for docs in input_dfs
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "BROADCAST_BYTES", -1)
        return submit_jobs(
            spark,
            {
                name: partial(run_stage, name)
                for name in get_selected_params(request, "stage")
            },
        )


@pytest.mark.parametrize("operator", ANNOTATORS)
def test_operator_annotates_every_row_and_overwrites_only_output_columns(
    annotated, operator
):
    result, empty_result = annotated[operator].result()
    rows = result.to_pylist()
    output_column = ANNOTATORS[operator][1]
    assert len(rows) == len(ROWS) and len(set(result.column_names)) == len(
        result.column_names
    )
    assert all(row[name] == name for row in rows for name in EXTRA_COLUMNS)
    assert all(row[output_column] not in (None, output_column) for row in rows)
    first, second = (row for row in rows if row["text"] == TEXT)
    assert first == second
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        result.column_names,
    )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_preserves_input_columns(staged, stage):
    input_columns, result, empty_result = staged[stage].result()
    assert (
        result.column_names
        == empty_result.column_names
        == input_columns + ["epoch"] * (stage == "source_mixing")
    )
    assert all(
        row[name] == name for row in result.to_pylist() for name in input_columns[4:]
    )
    assert (result.num_rows, empty_result.num_rows) == (EXPECTED_ROW_COUNTS[stage], 0)
