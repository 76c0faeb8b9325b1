"""Build a training mix from raw documents: quality filtering, line and document deduplication, decontamination, mixing.

`run` reads `documents`, `benchmark` and the optional `labels` table from a corpus directory. Each stage consumes the
full output of the previous stage and preserves its columns; the last stage adds `epoch`. See `tillbook.llm` for how
edge-case rows are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import decontaminate
from tillbook.llm.line_templates import drop_boilerplate
from tillbook.llm.mixing import assign_cyclic_weights, mix_documents
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.quality import drop_rejected
from tillbook.llm.queries import SOURCE_WEIGHTS, get_abusive_words
from tillbook.llm.tables import read_table
from tillbook.session import build_session
from tillbook.workspace import materialize_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the current quality policy, including those with null or empty text."""
    return drop_rejected(docs, abusive_words=get_abusive_words(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from all but each template's first document, and drop documents this leaves empty."""
    return _with_current_length(drop_boilerplate(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping passages from the rest."""
    return _with_current_length(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Documents with no words are excluded."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training mix, materializing each stage as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def _with_current_length(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the training mix")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    options = parser.parse_args()
    run(build_session(options.master), options.corpus).write.parquet(options.output)
