"""Skew handling for stateful streams, where Spark uses neither adaptive execution nor map-side deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.tasks import register_pickle_by_value
from tillbook.workspace import materialize_table

register_pickle_by_value(__name__)

BROADCAST_ROW_THRESHOLD = 500_000

# Keep this small: every micro-batch shuffles one copy of a large lookup table per salt bucket.
_NUM_SALT_BUCKETS = 8


def join_static(
    stream: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_columns: Sequence[str],
    how: str,
    broadcast_threshold: int = BROADCAST_ROW_THRESHOLD,
) -> DataFrame:
    """Join a stream that may be skewed on `join_key` to a snapshot of `lookup`, which has one narrow row per key.

    A lookup with at most `broadcast_threshold` rows is broadcast. A larger one is replicated for each salt bucket,
    and the rows of a hot key are distributed across the buckets by hashing `salt_columns`.
    """
    lookup = materialize_table(lookup)
    if lookup.count() <= broadcast_threshold:
        return stream.join(lookup.hint("broadcast"), join_key, how)
    salted_stream = stream.selectExpr(
        "*", f"pmod(hash({', '.join(salt_columns)}), {_NUM_SALT_BUCKETS}) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_stream.join(
        replicated_lookup.hint("merge"), ["_salt", join_key], how
    ).drop("_salt")


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, so that few duplicates are shuffled to the single task holding a row's state."""
    return stream.mapInArrow(_deduplicate_arrow_batches, stream.schema.toNullable())


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
