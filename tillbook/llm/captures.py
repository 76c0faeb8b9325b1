"""Group WARC records into captures, regardless of their location in the archives."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import sql_literal
from tillbook.operators.relational import join_skewed
from tillbook.workspace import materialize_table

_IS_CAPTURE_RECORD = "record_type IN ('response', 'revisit', 'resource')"


def extract_header_field(headers: str, field_name: str) -> str:
    """Build SQL that extracts the first value of `field_name` from `headers`, or null if there is none."""
    pattern = rf"(?im)^\Q{field_name}\E:[ \t]*(.*)"
    return f"nullif(regexp_extract({headers}, {sql_literal(pattern)}), '')"


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record in the output of `warc.read_records`.

    Each row has `capture_id`, `target_uri`, `date`, `file`, `response`, and the arrays `requests` and `metadata`
    sorted by record ID. A record belongs to a capture if either references the other in `concurrent_to`. A metadata
    record also belongs if it references one of the capture's requests. Request and metadata records are
    deduplicated, but duplicate responses produce duplicate rows. Records that match no capture are dropped.
    """
    records_df = materialize_table(records_df)
    primary_df = records_df.filter(_IS_CAPTURE_RECORD)
    auxiliary_df = records_df.filter("record_type IN ('request', 'metadata')")
    auxiliary_links_df = auxiliary_df.selectExpr(
        "record_id", "record_type", "head", "explode(concurrent_to) AS capture_id"
    )
    primary_links_df = join_skewed(
        primary_df.selectExpr(
            "record_id AS capture_id", "explode(concurrent_to) AS record_id"
        ),
        auxiliary_df.select("record_id", "record_type", "head"),
        ["record_id"],
    )
    direct_links_df = auxiliary_links_df.unionByName(primary_links_df)
    indirect_links_df = join_skewed(
        auxiliary_links_df.filter("record_type = 'metadata'").withColumnRenamed(
            "capture_id", "request_id"
        ),
        direct_links_df.filter("record_type = 'request'")
        .selectExpr("record_id AS request_id", "capture_id")
        .distinct(),
        ["request_id"],
    )
    collect_by_type = "sort_array(collect_set(struct(record_id, head)) FILTER (WHERE record_type = '{}'))".format
    related_df = direct_links_df.unionByName(
        indirect_links_df.drop("request_id")
    ).filter("capture_id IS NOT NULL")
    related_df = related_df.groupBy("capture_id").agg(
        *named(
            requests=collect_by_type("request"), metadata=collect_by_type("metadata")
        )
    )
    response_expr = rf"""struct(
        record_type,
        try_cast(regexp_extract(head, r'^HTTP/\S+ (\d+)') AS int) AS status,
        {extract_header_field("head", "Content-Type")} AS content_type,
        head, refers_to, payload_bytes, payload_digest, payload)"""
    responses_df = primary_df.select(
        *named(capture_id="record_id"),
        "target_uri",
        "date",
        "file",
        *named(response=response_expr),
    )
    captures_df = join_skewed(responses_df, related_df, ["capture_id"], "left")
    return derive_columns(
        captures_df,
        requests="nvl(requests, array())",
        metadata="nvl(metadata, array())",
    )


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Add an `original` struct with the ID, metadata, payload size and digest of the capture that stores the payload.

    A capture that is not a revisit is its own original. `original` is null if a revisit refers to a missing record.
    """
    captures_df = materialize_table(captures_df)
    original_expr = (
        "struct(capture_id, metadata, response.payload_bytes, response.payload_digest)"
    )
    non_revisits_df = derive_columns(
        captures_df.filter("response.record_type != 'revisit'"), original=original_expr
    )
    originals_df = non_revisits_df.groupBy(*named(original_id="capture_id")).agg(
        *named(original="min(original)")
    )
    revisits_df = derive_columns(
        captures_df.filter("response.record_type = 'revisit'"),
        original_id="response.refers_to",
    )
    return non_revisits_df.unionByName(
        join_skewed(revisits_df, originals_df, ["original_id"], "left").drop(
            "original_id"
        )
    )
