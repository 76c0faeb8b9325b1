"""Mix sources to target weights using hash-threshold sampling instead of a sort. Implemented entirely in Spark SQL.

Each document has a deterministic sampling hash, `draw`. A source is repeated for as many full epochs as fit in its
target, and the remainder is sampled from its documents whose hash is below a threshold. A larger budget only adds
samples, so the mix for a small trial run is a subset of the mix for the full run.

Texts are never truncated, and duplicate rows get identical results. Extra columns pass through unless overwritten
by an output column of the same name. Empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import materialize_lookup, quote_columns
from tillbook.operators.relational import (
    join_skewed,
    with_running_aggregates,
    union_all,
)
from tillbook.workspace import materialize_table

MAX_EPOCHS = 3

SAMPLE_HASH_BITS = 60
# Number of additional hash bits resolved by each histogram pass.
BUCKET_BITS = 10


def add_sampling_columns(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add the word count (`size`) and sampling hash (`draw`). Rows with the same id and text are sampled together."""
    return derive_columns(
        docs,
        size=r"bigint(nvl(regexp_count(text, r'\S+'), 0))",
        draw=f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), {64 - SAMPLE_HASH_BITS})",
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code-point order with nulls last."""
    sources = materialize_table(sizes.select("source").distinct())
    ranked = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], sums={"rank": "1"}
    )
    weights_sql = ", ".join(f"{float(weight)}D" for weight in weight_cycle)
    return ranked.selectExpr(
        "source",
        f"array({weights_sql})[int((rank - 1) % {len(weight_cycle)})] AS weight",
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and the sampling `threshold` per `budget` and `source`.

    `sizes` holds each document's `source`, `size` and `draw`; materialize it first, as it is read more than once.
    Each budget is a multiple of the total corpus size, allocated according to `weights` (`source`, `weight`).
    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the other sources.
    The mix is within half a document of each target. Null is treated as a regular source. Sources without a
    positive weight get no allocation, and a source with multiple weights uses the maximum.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError("needs budgets that are not negative, and at least one epoch")
    sizes = derive_columns(sizes, source_key="xxhash64(source)")
    targets = materialize_table(
        _compute_source_targets(sizes, weights, budgets, max_epochs)
    )
    target_words = "bigint(round(target))"
    remainders = targets.selectExpr(
        "source_key", "budget", f"try_mod({target_words}, source_size) AS wanted"
    ).filter("wanted > 0")
    return targets.join(
        _compute_sampling_thresholds(sizes, remainders),
        ["source_key", "budget"],
        "left",
    ).select(
        "budget",
        "source",
        "source_size",
        "target",
        *named(
            epochs=f"{target_words} div greatest(source_size, 1)",
            threshold="nvl(threshold, 0)",
        ),
    )


def apply_plan(
    sized_docs: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Join the plan to `sized_docs`, adding `source_size`, `target`, `copies` and the sampled word count (`taken`).

    Documents with no words, or whose source is missing from the plan, get zero copies.
    """
    budget_plan = plan.filter(F.col("budget") == budget).selectExpr(
        "xxhash64(source) AS source_key", "source_size", "target", "epochs", "threshold"
    )
    base_df = sized_docs.drop("source_size", "target", "copies", "taken")
    packed = base_df.select(
        F.struct(*quote_columns(base_df.columns)).alias("original"),
        *named(source_key="xxhash64(source)"),
    )
    copies_sql = (
        "if(original.size > 0, nvl(epochs + int(original.draw < threshold), 0), 0)"
    )
    return packed.join(materialize_lookup(budget_plan), "source_key", "left").select(
        "original.*",
        "source_size",
        "target",
        *named(copies=copies_sql, taken=f"{copies_sql} * original.size"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document copy, with a zero-based copy index in `epoch`. No text is shuffled."""
    base_df = docs.drop("epoch")
    sized_docs = add_sampling_columns(
        base_df.select(
            "doc_id",
            "text",
            "source",
            F.struct(*quote_columns(base_df.columns)).alias("row"),
        ),
        seed,
    )
    plan = plan_mix(
        materialize_table(sized_docs.select("source", "size", "draw")),
        weights,
        [budget],
        max_epochs,
    )
    # This step only needs to know whether a document has any words, which is much cheaper than counting them.
    sampled = apply_plan(
        derive_columns(sized_docs, size=r"int(text RLIKE r'\S')"), plan, budget
    )
    return sampled.selectExpr(
        "row.*", "explode(if(copies > 0, sequence(0, int(copies) - 1), NULL)) AS epoch"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: every source gets the same words per unit of weight, up to its cap.

    Sources saturate in order of cap / weight. Assuming that only a given prefix of that order is saturated yields
    a lower bound on the water level. The bound is exact for one prefix, so the level is the maximum over prefixes.
    """
    totals = sizes.groupBy("source_key", "source").agg(*named(source_size="sum(size)"))
    source_weights = weights.groupBy(*named(source_key="xxhash64(source)")).agg(
        *named(weight="double(max(weight))")
    )
    weighted = derive_columns(
        totals.join(source_weights, "source_key", "left"), weight="greatest(weight, 0)"
    )
    capped = materialize_table(
        derive_columns(weighted, cap=f"if(weight > 0, {max_epochs} * source_size, 0)")
    )
    order_by = [F.expr("try_divide(cap, weight)"), "source_key"]
    cumulative = with_running_aggregates(
        capped,
        [],
        order_by,
        sums={"caps": "cap", "weights": "weight", "sizes": "source_size"},
    )
    budgets_sql = ", ".join(f"{float(budget)}D" for budget in set(budgets))
    cumulative = materialize_table(
        cumulative.selectExpr("*", f"explode(array({budgets_sql})) AS budget")
    )
    level_sql = "max(try_divide(budget * sizes_end - (caps - cap), weights_end - weights + weight))"
    with_level = join_skewed(
        cumulative,
        cumulative.groupBy("budget").agg(*named(level=level_sql)),
        ["budget"],
    )
    return with_level.selectExpr(
        "budget",
        "source_key",
        "source",
        "source_size",
        "least(double(cap), nvl(level, 0) * weight) AS target",
    )


def _compute_sampling_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash `threshold` per source and budget whose sampled word count is closest to `wanted`.

    A histogram of word counts by hash prefix locates the bucket where the running total reaches `wanted`. Only that
    bucket's documents feed the next, finer histogram, until the bucket contains a single hash value.
    """
    candidates = sizes.filter("size > 0").select("source_key", "size", "draw")
    pending = derive_columns(remainders, parent="0L")
    resolved = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = derive_columns(candidates, bucket=f"shiftright(draw, {shift})")
        histogram = candidates.groupBy("source_key", "bucket").agg(
            *named(
                words="sum(size)",
                low="min(draw)",
                high="max(draw)",
                parent=f"shiftright(bucket, {BUCKET_BITS})",
            )
        )
        preceding_words = (
            "sum(words) OVER (PARTITION BY source_key, budget ORDER BY bucket) - words"
        )
        remaining = derive_columns(
            histogram.join(pending, ["source_key", "parent"]),
            wanted=f"wanted - ({preceding_words})",
        )
        boundaries = materialize_table(
            remaining.filter("wanted >= 0 AND wanted < words")
        )
        resolved.append(
            derive_columns(
                boundaries.filter("low = high"),
                threshold="low + int(2 * wanted >= words)",
            )
        )
        unresolved = boundaries.filter("low < high")
        if unresolved.isEmpty():
            break
        pending = unresolved.selectExpr(
            "source_key", "budget", "wanted", "bucket AS parent"
        )
        buckets = materialize_lookup(unresolved.select("source_key", "bucket"))
        candidates = materialize_table(
            candidates.join(buckets, ["source_key", "bucket"], "semi")
        )
    return union_all(resolved).select("source_key", "budget", "threshold")
