import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import actions, risk
from shelfwise.plans import actions as action_jobs

COVER = (
    "store_id string, sku_id string, on_hand decimal(12,3), on_order decimal(12,3), demand double, "
    "cover double, cover_with_order double, at_risk boolean, _sold decimal(22,3)"
)


def _cover_rows(seed, stores=12, skus=4):
    """Made-up stock positions: some stores overstocked, some short, for a few SKUs."""
    rng = random.Random(seed)
    rows = []
    for s in range(stores):
        for k in range(skus):
            sold = Decimal(rng.choice([0, 14, 28, 56, 140, 280]))
            on_hand = Decimal(rng.choice([0, 5, 20, 60, 200, 400]))
            on_order = Decimal(rng.choice([0, 0, 10]))
            demand = float(sold) / 28
            cover = float(on_hand) / demand if demand > 0 else None
            with_order = float(on_hand + on_order) / demand if demand > 0 else None
            rows.append((f"S{s:02d}", f"K{k}", on_hand, on_order, demand, cover, with_order, False, sold))
    return rows


def _brute_force(rows, regions, target=14, window=28):
    import math

    out = {}
    groups = {}
    for store, sku, oh, oo, _d, _c, _w, _r, sold in rows:
        region = regions.get(store)
        if region is None:
            continue
        need = math.ceil((sold * target - (oh + oo) * window) / window) if sold > 0 else 0
        surplus = math.floor((oh * window - sold * target) / window)
        g = groups.setdefault((region, sku), ([], []))
        if surplus > 0:
            g[0].append((store, surplus))
        if need > 0:
            g[1].append((store, need))
    for (region, sku), (donors, takers) in groups.items():
        donors.sort(key=lambda x: (-x[1], x[0]))
        takers.sort(key=lambda x: (-x[1], x[0]))
        di = ti = 0
        d_left = donors[0][1] if donors else 0
        t_left = takers[0][1] if takers else 0
        while di < len(donors) and ti < len(takers):
            move = min(d_left, t_left)
            key = (region, sku, donors[di][0], takers[ti][0])
            out[key] = out.get(key, 0) + move
            d_left -= move
            t_left -= move
            if d_left == 0:
                di += 1
                d_left = donors[di][1] if di < len(donors) else 0
            if t_left == 0:
                ti += 1
                t_left = takers[ti][1] if ti < len(takers) else 0
    return {k: v for k, v in out.items() if v > 0}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_transfers_match_greedy_and_conserve_stock(spark, seed):
    rows = _cover_rows(seed)
    regions = {f"S{s:02d}": ("NORTH" if s % 3 else "SOUTH") for s in range(12)}
    regions["S11"] = None
    stores = spark.createDataFrame([(s, r) for s, r in regions.items()], "store_id string, region string")
    plan = actions.transfer_plan(spark.createDataFrame(rows, COVER), stores).collect()
    got = {(r.region, r.sku_id, r.source_store_id, r.store_id): r.units for r in plan}
    assert got == _brute_force(rows, regions)
    assert got, "the made-up positions should produce transfers"
    assert all(r.source_store_id != r.store_id for r in plan)


def test_transfers_do_not_depend_on_partitioning(spark):
    rows = _cover_rows(5)
    regions = {f"S{s:02d}": "EAST" for s in range(12)}
    stores = spark.createDataFrame(list(regions.items()), "store_id string, region string")
    a = actions.transfer_plan(spark.createDataFrame(rows, COVER).repartition(7), stores).collect()
    b = actions.transfer_plan(spark.createDataFrame(rows, COVER).coalesce(1), stores).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_payloads_valid_and_backlog_ranked(spark, small):
    acts = action_jobs.recommend_actions(spark, small)
    payloads = actions.action_payloads(acts)
    assert payloads.count() == acts.count()
    assert payloads.where(~F.col("valid")).count() == 0
    # A made-up action with no units is rejected by validation.
    broken = acts.limit(1).withColumn("units", F.lit(0.0))
    assert actions.action_payloads(broken).first().valid is False
    backlog = actions.action_backlog(acts, 3).collect()
    per_store = {}
    for r in backlog:
        per_store.setdefault(r.store_id, []).append(r)
    for rows in per_store.values():
        assert [r.priority for r in sorted(rows, key=lambda r: r.priority)] == list(range(1, len(rows) + 1))
        nets = [r.net_impact for r in sorted(rows, key=lambda r: r.priority)]
        known = [n for n in nets if n is not None]
        assert nets == sorted(known, reverse=True) + [None] * (len(nets) - len(known))


def test_transferred_units_are_not_marked_down_and_unknown_costs_rank_last(spark):
    # Made-up positions: A is overstocked, B is short of K1 in the same region, and C has no store to send to.
    rows = [
        ("A", "K1", Decimal(100), Decimal(0), 1.0, 100.0, 100.0, False, Decimal(28)),
        ("B", "K1", Decimal(0), Decimal(0), 5.0, 0.0, 0.0, True, Decimal(140)),
        ("C", "K1", Decimal(100), Decimal(0), 1.0, 100.0, 100.0, False, Decimal(28)),
        ("C", "K2", Decimal(100), Decimal(0), 1.0, 100.0, 100.0, False, Decimal(28)),
    ]
    stores = spark.createDataFrame([("A", "N"), ("B", "N"), ("C", "S")], "store_id string, region string")
    skus = spark.createDataFrame([("K1", 2.0, 5.0), ("K2", None, 50.0)], "sku_id string, unit_cost double, unit_price double")
    quiet = spark.createDataFrame([], "store_id string, sku_id string, d date, direction string, residual double")
    acts = actions.recommend_actions(spark.createDataFrame(rows, COVER), quiet, stores, skus, "2025-06-30")
    found = {r.action_id: r for r in acts.collect()}
    assert found["transfer:A:B:K1"].units == 70
    assert "price:A:K1" not in found
    assert found["price:C:K1"].units == found["price:C:K2"].units == 44
    assert found["price:C:K2"].est_margin_impact is None
    assert actions.action_payloads(acts).where("not valid").count() == 0
    ranked = actions.action_backlog(acts).where("store_id = 'C'").orderBy("priority").collect()
    assert [r.sku_id for r in ranked] == ["K1", "K2"]


def test_reorder_quantity_is_exact(spark):
    # Made-up position: 28-day sales of 2 units give a need of exactly 1 unit at 14 days' target.
    rows = [("S1", "K1", Decimal(0), Decimal(0), 2 / 28, 0.0, 0.0, True, Decimal(2))]
    out = risk.reorder_suggestions(spark.createDataFrame(rows, COVER)).collect()
    assert out[0].reorder_qty == 1
