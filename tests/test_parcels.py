"""Check shipment groups and distances to fake orders against a breadth-first search from each order."""

import random
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_rows_equal,
    get_reference_rows,
    create_df,
    group_rows,
    read_table,
)
from tillbook.analytics import parcels
from tillbook.queries import audits

COLUMNS = {"trade_id": "string", "express_no": "string", "order_date": "date"}


def reference_graph_search(rows, fake_ids) -> tuple[list[tuple], list[tuple]]:
    by_order = group_rows(rows, "trade_id")
    by_waybill = group_rows(rows, "express_no")
    groups, nearest_fakes = [], []
    for order_id in by_order:
        distances, frontier = {order_id: 0}, {order_id}
        while frontier:
            waybills = {
                row.express_no for node in frontier for row in by_order[node]
            } - {""}
            frontier = {
                row.trade_id for waybill in waybills for row in by_waybill[waybill]
            } - set(distances)
            distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
        component_rows = [row for node in distances for row in by_order[node]]
        order_dates = [str(row.order_date) for row in component_rows]
        waybill_count = len({row.express_no for row in component_rows} - {""})
        groups.append(
            (
                order_id,
                min(distances),
                len(distances),
                waybill_count,
                min(order_dates),
                max(order_dates),
            )
        )
        if order_id not in fake_ids and fake_ids & set(distances):
            nearest_fakes.append(
                (
                    order_id,
                    *min(
                        (distances[fake_id], fake_id)
                        for fake_id in fake_ids & set(distances)
                    ),
                )
            )
    return groups, nearest_fakes


def with_string_dates(groups_df):
    return groups_df.selectExpr(
        *groups_df.columns[:4], "string(first_date)", "string(last_date)"
    )


def generate_orders(chain: int) -> list[SimpleNamespace]:
    """Generate an order chain with shuffled IDs, a placeholder waybill, a small random subgraph, and rows with no waybill."""
    rng = random.Random(chain)
    ids = [str(number) for number in rng.sample(range(5000), chain + 100)]
    edges = [
        (ids[i + offset], f"chain{i}") for i in range(chain - 1) for offset in (0, 1)
    ]
    edges += [(order_id, "0000") for order_id in ids[chain - 1 : chain + 40]]
    edges += [(rng.choice(ids[-40:]), f"tangle{rng.randrange(12)}") for _ in range(60)]
    edges += [(order_id, "") for order_id in ids[::3]]
    return [
        SimpleNamespace(
            trade_id=order_id,
            express_no=waybill,
            order_date=f"2024-11-1{rng.randrange(10)}",
        )
        for order_id, waybill in edges
    ]


def test_graph_queries_match_reference_on_sample_data(spark, sample):
    fake_ids = {row["trade_id"] for row in read_table(sample, "fake_orders")}
    expected_groups, expected_proximity = reference_graph_search(
        get_reference_rows("paid_orders", sample), fake_ids
    )
    assert_rows_equal(
        with_string_dates(audits.shipment_groups(spark, sample)), expected_groups
    )
    assert_rows_equal(audits.fake_order_proximity(spark, sample), expected_proximity)


def test_chain_exceeding_edges_per_task_forms_one_connected_component(spark):
    rows = generate_orders(chain=300)
    groups_df = parcels.shipment_groups(
        create_df(spark, COLUMNS, map(vars, rows)), edges_per_task=40
    )
    assert_rows_equal(
        with_string_dates(groups_df), reference_graph_search(rows, set())[0]
    )


@pytest.mark.parametrize("edges_per_task", [25, 1000], ids=["by joins", "in memory"])
def test_nearest_fake_order_with_ties(spark, edges_per_task):
    rows = generate_orders(chain=7)
    fake_ids = {
        rows[0].trade_id,
        rows[7].trade_id,
        *(row.trade_id for row in rows[60:100:9]),
        "unknown",
        None,
    }
    fake_orders_df = create_df(
        spark, "fake_orders", [(order_id,) for order_id in fake_ids] * 2
    )
    proximity_df = parcels.fake_order_proximity(
        create_df(spark, COLUMNS, map(vars, rows)), fake_orders_df, edges_per_task
    )
    assert_rows_equal(proximity_df, reference_graph_search(rows, fake_ids)[1])
