import random
from collections import Counter

import pytest

from tests.llm.corpus import collect_sorted, table
from tillbook.llm import mixing
from tillbook.workspace import materialize_table

SCHEMA = "doc_id bigint, text string, source string"
BUDGETS = (0.1, 0.5, 1.0, 4.0)


def reference_capped_targets(sizes, weights, budget):
    """Cap each source's target and redistribute the excess until no target exceeds its cap."""
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        }
        targets |= {
            source: min(3 * sizes[source], scale * weights[source])
            for source in capped or uncapped
        }
        uncapped -= set(targets)
    return targets


def reference_copy_counts(rows, target):
    epochs, remaining = divmod(
        int(target + 0.5), max(1, sum(row["size"] for row in rows))
    )
    copy_counts = {}
    for row in sorted(rows, key=lambda row: row["draw"]):
        copy_counts[row["doc_id"]] = (
            epochs + (remaining > 0 and 2 * remaining >= row["size"])
            if row["size"]
            else 0
        )
        remaining -= row["size"]
    return copy_counts


@pytest.fixture(scope="module")
def mixes(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 6000
        + ["B"] * 3
        + ["a"] * 700
        + ["é"] * 350
        + [""] * 900
        + [None] * 400
    )
    rows = [
        (doc_id, "w\t" * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "silent"), (-2, "long\u00a0word " * 50_000, "a")]
    sizes_df = materialize_table(
        mixing.add_sampling_columns(table(spark, SCHEMA, rows)).drop("text")
    )
    plan = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (5, 2, 1)), BUDGETS
    )
    return {
        budget: collect_sorted(mixing.apply_plan(sizes_df, plan, budget))
        for budget in BUDGETS
    }


@pytest.mark.parametrize("budget", BUDGETS)
def test_mix_matches_sort_based_reference(mixes, budget):
    rows, sizes = mixes[budget], Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    assert [row["size"] for row in rows[:2]] == [50_000, 0]
    weights = {"": 5, "B": 2, "a": 1, "hot": 5, "silent": 2, "é": 1, None: 5}
    for source, target in reference_capped_targets(
        sizes, weights, budget * sizes.total()
    ).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert {
            row["doc_id"]: row["copies"] for row in source_rows
        } == reference_copy_counts(source_rows, source_rows[0]["target"])
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 0.5
        )


def test_smaller_budget_mixes_are_subsets_of_larger_ones(mixes):
    for doc_rows in zip(*mixes.values()):
        copy_counts = [row["copies"] for row in doc_rows]
        assert copy_counts == sorted(copy_counts) and copy_counts[-1] <= 3


def test_repeats_documents_per_epoch_and_excludes_unweighted_sources(spark):
    docs = table(
        spark,
        SCHEMA,
        [(1, "a b", "x"), (2, "c d e", "y"), (3, None, "x"), (4, "f", "z")],
    )
    weights_df = table(
        spark,
        "source string, weight double",
        [("x", 1.0), ("x", None), ("y", -1.0), ("absent", 9.0)],
    )
    assert sorted(
        mixing.mix_documents(docs, weights_df).select("doc_id", "epoch").collect()
    ) == [(1, 0), (1, 1), (1, 2)]
