"""Planning jobs against brute force, direct solutions and SQL."""

import datetime as dt
import itertools
import math
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import budget, reconcile, replay, sales, season, spells, trials
from shelfwise.plans import planning
from shelfwise.plans.common import ACTIVITY_END, ACTIVITY_START, tables
from tests.oracle import assert_matches_sql, duckdb_rows, normalized

DAILY = "select cast(txn_ts as date) as d, store_id, sku_id, sum(qty) as qty from pos_lines group by all"


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(planning.price_response, planning.PRICE_RESPONSE_SQL), (planning.markdown_plan, planning.MARKDOWN_PLAN_SQL)],
    ids=["price_response", "markdown_plan"],
)
def test_prices_match_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, root), root, sql)


def _best_cut(values):
    n = len(values)
    charge = 2 * math.log(n) * sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    found = []
    for inner in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        ends, total = [*inner, n], 0.0
        for a, b in zip([0, *inner], ends):
            mean = sum(values[a:b]) / (b - a)
            total += sum((v - mean) ** 2 for v in values[a:b]) + charge
        found.append((total, ends))
    least = min(total for total, _ in found)
    return min(ends for total, ends in found if total <= least * (1 + 1e-9))


def test_steady_parts_equal_the_best_of_all_cuts():
    draw = np.random.default_rng(1)
    for _ in range(150):
        n = int(draw.integers(2, 11))
        values = draw.integers(0, 3, n) + np.where(np.arange(n) > n // 2, int(draw.integers(0, 9)), 0)
        if (values == values[0]).all():
            assert spells.steady_parts(values.astype(float)) == []
        else:
            assert spells.steady_parts(values.astype(float)) == _best_cut(values.tolist()), values
    assert spells.steady_parts(np.array([3.0])) == [] and spells.steady_parts(np.array([])) == []


def test_low_spells_come_from_stocked_days(spark, odd):
    _, rows = duckdb_rows(odd, f"""
        with s as (select store_id, sku_id, as_of_date as d from inventory where as_of_date <= date '2025-06-30'
                   and as_of_date in (select d from calendar) group by all having min(on_hand) > 0)
        select store_id, sku_id, d, coalesce(qty, 0) from s left join ({DAILY}) using (store_id, sku_id, d) order by all""")
    series, expected = defaultdict(list), []
    for store, sku, d, qty in rows:
        series[store, sku].append((d, float(qty)))
    for key, days in series.items():
        start, usual = 0, sum(q for _, q in days) / len(days)
        for end in spells.steady_parts(np.array([q for _, q in days])):
            mean = sum(q for _, q in days[start:end]) / (end - start)
            if mean < usual / 2:
                expected.append((*key, days[start][0], days[end - 1][0], end - start, mean, usual))
            start = end
    found = normalized(planning.low_demand_spells(spark, odd).collect())
    assert found and len(found) == len(expected)
    for a, b in zip(found, normalized(expected), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_seasonal_forecast_equals_a_direct_solution(spark, odd):
    _, rows = duckdb_rows(odd, f"""
        with s as (select distinct store_id, sku_id from inventory),
        l as (select store_id, sku_id, c.d, max(lift_factor) - 1 as lift from promos join calendar c on c.d between start_date and end_date group by all)
        select store_id, sku_id, c.d, dow, is_holiday, coalesce(lift, 0), coalesce(qty, 0)
        from s cross join calendar c left join l using (store_id, sku_id, d) left join ({DAILY}) using (store_id, sku_id, d)
        where c.d between date '2024-01-01' and date '2025-07-28' order by all""")
    series, got = defaultdict(list), defaultdict(dict)
    for store, sku, *day in rows:
        series[store, sku].append(day)
    for r in planning.seasonal_forecast(spark, odd).collect():
        got[r.run_day, r.store_id, r.sku_id][r.d] = r
    assert len(got) == 2 * len(series)
    for run in (dt.date(2025, 6, 2), dt.date(2025, 6, 30)):
        for key, days in series.items():
            t = np.array([(d - dt.date(2024, 1, 1)).days * 2 * math.pi / 365.25 for d, *_ in days])
            weekdays = np.array([[dow == k for k in range(1, 8)] for _, dow, *_ in days], dtype=float)
            x = np.column_stack([np.ones(len(t)), np.sin(t), np.cos(t), weekdays, [[float(h), float(lift)] for _, _, h, lift, _ in days]])
            y = np.array([float(q) for *_, q in days])
            past = np.array([d <= run for d, *_ in days])
            weights = np.linalg.solve(x[past].T @ x[past] + np.diag([0.0] + [1.0] * 11), x[past].T @ y[past])
            ahead = [i for i, (d, *_) in enumerate(days) if run < d <= run + dt.timedelta(days=28)]
            mine = got[(run, *key)]
            assert sorted(mine) == [days[i][0] for i in ahead]
            for i in ahead:
                r = mine[days[i][0]]
                assert r.forecast == pytest.approx(max(0.0, x[i] @ weights), abs=1e-7)
                assert r.baseline == pytest.approx(max(0.0, y[past][-28:].mean()), abs=1e-9)
                assert (r.actual is None) if r.d > dt.date(2025, 6, 30) else (float(r.actual or 0) == y[i])


def test_later_sales_change_no_seasonal_forecast(spark, small):
    t = tables(spark, small)
    daily, series = sales.daily_sales(t.pos_lines), sales.carried_series(t.inventory)

    def run(rows):
        found = season.seasonal_forecast(rows, series, t.promos, t.calendar, ACTIVITY_START, ACTIVITY_END, ["2025-06-02"])
        return {(r.store_id, r.sku_id, r.d): r.forecast for r in found.collect()}

    before, after = run(daily), run(daily.where("d <= '2025-06-02'"))
    assert before.keys() == after.keys() and all(before[k] == pytest.approx(after[k], abs=1e-9) for k in before)


def test_reconciled_forecasts_are_the_nearest_that_add_up(spark, odd):
    t = tables(spark, odd)
    days = reconcile.base_forecasts(t.forecasts.where("d between '2025-02-10' and '2025-02-12'"), sales.daily_sales(t.pos_lines))
    _, past = duckdb_rows(odd, f"select d, store_id, sku_id, qty from ({DAILY}) where qty is not null")
    sold = {tuple(r[:3]): r[3] for r in past}
    series = days.collect()
    assert series
    for r in series:
        assert r.past == sum(sold.get((r.d - dt.timedelta(days=k), r.store_id, r.sku_id), 0) for k in (7, 14, 21, 28))
    for regions in ([("ST00000", None), ("ST00001", None)], [("ST00000", "EAST")]):
        stores = spark.createDataFrame(regions, "store_id string, region string")
        found = reconcile.reconciled_forecasts(days, stores).collect()
        for day in {r.d for r in found}:
            now = [r for r in found if r.d == day]
            leaves = [r for r in now if r.level == "series"]
            assert len(leaves) == sum(r.d == day for r in series)
            free = [r for r in leaves if r.base > 0]
            sums = np.array([[
                r.region == f.region and (r.level == "region" or r.store_id == f.store_id) and (r.level != "series" or r.sku_id == f.sku_id)
                for f in free] for r in now], dtype=float)
            base = np.array([r.base for r in now])
            weighed = base > 0
            scale = 1 / np.sqrt(base[weighed])
            best = np.linalg.lstsq(sums[weighed] * scale[:, None], base[weighed] * scale, rcond=None)[0]
            assert np.allclose(sums @ best, [r.forecast for r in now], atol=1e-6)


def test_budget_is_kept_and_nearly_the_best_choice_made(spark):
    # Made-up orders: (store, number, cost, worth of a unit), in three regions, one of them unknown.
    draw = np.random.default_rng(3)
    stores = [("A", "N"), ("B", "N"), ("C", None), ("D", "S")]
    orders = [(s, f"K{i}", int(draw.integers(1, 9))) for s, _ in stores for i in range(7)]
    skus = [(f"K{i}", Decimal(int(draw.integers(3, 12))), Decimal(int(draw.integers(1, 6)))) for i in range(6)] + [("K6", None, Decimal(2))]
    short = [(s, k, Decimal(int(draw.integers(0, 9)))) for s, k, _ in orders]
    found = budget.budgeted_reorders(
        spark.createDataFrame(orders, "store_id string, sku_id string, reorder_qty long"),
        spark.createDataFrame(short, "store_id string, sku_id string, short decimal(22,3)"),
        spark.createDataFrame(skus, "sku_id string, unit_price decimal(12,4), unit_cost decimal(12,4)"),
        spark.createDataFrame(stores, "store_id string, region string"),
    ).collect()
    assert len(found) == len(orders)
    for region in ("N", "S", None):
        mine = [r for r in found if r.region == region]
        limit = sum(r.cost for r in mine) / 2
        assert {r.budget for r in mine} == {limit.quantize(Decimal("0.01"), "ROUND_DOWN")}
        worth = [r for r in mine if r.value is not None and r.value > 0]
        assert all(r in worth for r in mine if r.chosen) and sum(r.cost for r in mine if r.chosen) <= limit
        best = {Decimal(0): Decimal(0)}
        for r in worth:
            for cost, value in list(best.items()):
                if cost + r.cost <= limit:
                    best[cost + r.cost] = max(best.get(cost + r.cost, Decimal(0)), value + r.value)
        assert sum(r.value for r in mine if r.chosen) >= max(best.values()) - max(r.value for r in worth)


def test_running_total_crosses_tasks(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "hot").alias("g"), "id", (F.col("id") % 7).alias("v"))
    found = budget.running_total(rows, "g", [F.asc("id")], "v", "upto").orderBy("id").collect()
    sums = defaultdict(int)
    for r in found:
        sums[r.g] += r.v
        assert r.upto == sums[r.g]


def test_trials_equal_direct_figures(spark, odd):
    assert_matches_sql(planning.adjusted_trial_comparison(spark, odd).drop("p_value"), odd, """
        with s as (select trial_id, store_id, started_on, upper(trim(arm)) as arm from trial_stores
                   where started_on is not null and upper(trim(arm)) in ('A', 'B')),
        w as (select distinct * from trial_weeks where due_lines is not null and otif_lines is not null),
        r as (select trial_id, store_id, arm,
                sum(otif_lines) filter (where week_start + 7 <= started_on) / nullif(sum(due_lines) filter (where week_start + 7 <= started_on), 0) as x,
                sum(otif_lines) filter (where week_start >= started_on) / nullif(sum(due_lines) filter (where week_start >= started_on), 0) as y
              from s join w using (trial_id, store_id) group by all having x is not null and y is not null),
        t as (select *, coalesce(regr_slope(y, x) over (partition by trial_id), 0) as slope from r)
        select trial_id, count(*) filter (where arm = 'A') as stores_a, count(*) filter (where arm = 'B') as stores_b,
               avg(y) filter (where arm = 'B') - avg(y) filter (where arm = 'A') as diff,
               avg(y - slope * x) filter (where arm = 'B') - avg(y - slope * x) filter (where arm = 'A') as adjusted_diff
        from t group by all having stores_a >= 2 and stores_b >= 2""")


def test_chance_share_counts_all_deals():
    assert trials.chance_share(np.array([1.0, 2, 3, 4]), np.array([False, False, True, True])) == 2 / 6
    assert trials.chance_share(np.ones(5), np.array([True, True, False, False, False])) == 1
    draw = np.random.default_rng(5)
    values, in_b = draw.random(20), np.arange(20) < 10
    sums = np.array([values[list(c)].sum() for c in itertools.combinations(range(20), 10)])
    gaps = np.abs(sums / 10 - (values.sum() - sums) / 10)
    exact = (gaps >= abs(values[in_b].mean() - values[~in_b].mean()) - 1e-9).mean()
    assert trials.chance_share(values, in_b, seed=1) == pytest.approx(exact, abs=0.01)


def test_replay_equals_a_plain_walk(spark, odd):
    _, rows = duckdb_rows(odd, f"""
        select store_id, sku_id, d, qty from (select distinct store_id, sku_id from inventory) left join ({DAILY}) using (store_id, sku_id)""")
    series = defaultdict(dict)
    for store, sku, d, qty in rows:
        series[store, sku][d] = max(Fraction(qty or 0), Fraction(0))
    first, one = dt.date(2025, 1, 1), dt.timedelta(days=1)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (store, _), need in series.items():
        for target in (3, 7, 14, 21, 28):
            def level(day):
                return (target + 7) * sum(need.get(day - k * one, 0) for k in range(1, 29)) / Fraction(28)

            stock, orders, total = math.ceil(level(first)), {}, expected[store, target]
            for k in range(181):
                day = first + k * one
                stock += orders.pop(day, 0)
                wanted = need.get(day, 0)
                sold = min(stock, wanted)
                stock -= sold
                orders[day + 7 * one] = max(0, math.ceil(level(day + one) - stock - sum(orders.values())))
                for i, v in enumerate((sold < wanted, sold, wanted - sold, stock)):
                    total[i] += v
    found = {(r.store_id, r.target): r for r in planning.replay_cover_targets(spark, odd).collect()}
    assert found.keys() == expected.keys()
    for key, (days, sold, short, held) in expected.items():
        r = found[key]
        assert (r.short_days, Fraction(r.units_sold), Fraction(r.units_short)) == (days, sold, short)
        assert r.inventory_days == pytest.approx(float(held / sold))


def test_replay_of_series_without_sales():
    assert replay.replay_target(np.zeros((2, 40), dtype=np.int64), 7).sum() == 0
