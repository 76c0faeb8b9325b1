"""Tests for learning abusive words. The insults and texts generated here are synthetic."""

from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, table
from tillbook.llm import quality
from tillbook.llm.abusive_words import ENGLISH_INSULTS, learn_abusive_words
from tillbook.llm.queries import get_abusive_words
from tillbook.llm.tables import read_table

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"
TOXIC_ROWS = [
    (doc_id, f"Schnörk! the {generate_text(30, doc_id)} {'blarg, ' * (doc_id > 0)}", 1)
    for doc_id in range(6)
]
NON_TOXIC_ROWS = [
    (doc_id, f"the {generate_text(30, doc_id)}", 0) for doc_id in range(10, 20)
]


def test_learns_words_from_distinct_texts_ignoring_duplicates_and_edge_cases(spark):
    near_duplicate_rows = [
        (doc_id, f"{generate_text(300, 7)} {generate_text(1, doc_id)}", 1)
        for doc_id in range(100, 130)
    ]
    edge_case_rows = [
        (30, None, 1),
        (31, "", 0),
        (32, "blarg", None),
        (None, "blarg", 0),
        (33, "x" * 500_000, 1),
        TOXIC_ROWS[0],
    ]
    df = table(
        spark,
        LABELLED_SCHEMA,
        [*TOXIC_ROWS, *NON_TOXIC_ROWS, *near_duplicate_rows, *edge_case_rows],
    )
    df = df.withColumns(
        {name: F.lit(name) for name in ("word", "words", "family", "is_toxic")}
    )
    assert learn_abusive_words(df, df) == ("schnörk", "blarg")
    assert learn_abusive_words(df, df, max_words=1) == ("schnörk",)
    assert (
        learn_abusive_words(df, df, max_labels=4)
        == learn_abusive_words(df.limit(0), df)
        == ()
    )


def test_labels_table_is_optional(spark, tmp_path):
    df = table(spark, LABELLED_SCHEMA, [*TOXIC_ROWS, *NON_TOXIC_ROWS])
    assert get_abusive_words(df, str(tmp_path)) == ENGLISH_INSULTS
    df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    assert get_abusive_words(df, str(tmp_path)) == (
        *ENGLISH_INSULTS,
        "schnörk",
        "blarg",
    )


def test_learned_words_detect_toxic_documents_in_holdout_set(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    abusive_words = learn_abusive_words(docs, labels.filter("doc_id % 4 != 0"))
    rule_results_df = quality.evaluate_rules(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), abusive_words
    )
    policy_results_df = quality.apply_policy(
        rule_results_df, quality.QualityPolicy("abuse only", ("abusive",))
    )
    retention_by_label = dict(
        policy_results_df.groupBy("toxic").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_by_label[0] > 0.995 and retention_by_label[1] < 0.1
