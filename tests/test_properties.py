"""Properties of the core operators on generated inputs (nulls, repeats, returns and odd ids included)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import delivery, sales, stock
from shelfwise.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.sampled_from(["S1", "S2", "s1", "S1 ", None])
skus = st.sampled_from(["K1", "K2", "k1", None])
days = st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 1, 20))
qty = st.one_of(st.none(), st.decimals(min_value=-5, max_value=50, places=3, allow_nan=False, allow_infinity=False))
money = st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=2, allow_nan=False, allow_infinity=False))


@st.composite
def sale_lines(draw):
    rows = draw(st.lists(st.tuples(days, st.integers(0, 86399), ids, skus, qty, money), min_size=1, max_size=40))
    out = []
    for d, sec, store, sku, q, r in rows:
        ts = None if sec == 0 else dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=sec)
        out.append((ts, store, sku, q, r, dt.datetime(2024, 2, 1)))
    # Exact repeats of the first lines.
    return out + out[: draw(st.integers(0, 3))]


@SETTINGS
@given(lines=sale_lines(), parts=st.integers(1, 5))
def test_daily_sales_preserves_totals_and_partitioning(spark, lines, parts):
    df = spark.createDataFrame(lines, SCHEMAS["pos_lines"])
    a = sales.daily_sales(df.repartition(parts))
    b = sales.daily_sales(df.coalesce(1))
    total_in = sum((r[3] for r in lines if r[3] is not None), Decimal(0))
    total_out = sum((r.qty for r in a.collect() if r.qty is not None), Decimal(0))
    assert total_in == total_out
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


shipment_rows = st.lists(
    st.tuples(
        st.sampled_from(["P1", "P2", "P3"]),
        st.sampled_from(["S1", "S2"]),
        skus,
        st.decimals(min_value=0, max_value=20, places=3, allow_nan=False, allow_infinity=False),
        st.one_of(st.none(), days),
        st.one_of(st.none(), st.decimals(min_value=0, max_value=25, places=3, allow_nan=False, allow_infinity=False)),
        st.one_of(st.none(), days),
        st.one_of(st.none(), days),
        st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 1, 3)),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=shipment_rows)
def test_otif_flag_is_product_and_current_version_is_order_free(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["shipments"])
    flags = delivery.otif_lines(df).collect()
    assert len(flags) == len(rows)
    assert all(r.otif_flag == r.on_time * r.in_full for r in flags)
    assert all(v in (0, 1) for r in flags for v in (r.on_time, r.in_full, r.otif_flag))
    forward = sorted(map(str, delivery.current_shipments(df).collect()))
    backward = sorted(map(str, delivery.current_shipments(df.orderBy(F.desc("updated_at")).repartition(3)).collect()))
    assert forward == backward
    assert len(forward) == len({(r[0], r[2]) for r in rows})


@SETTINGS
@given(
    snaps=st.lists(st.tuples(days, st.sampled_from(["S1", "S2"]), st.sampled_from(["K1", "K2"]), qty, qty), min_size=1, max_size=30),
    promos=st.lists(
        st.tuples(st.one_of(st.none(), days), st.one_of(st.none(), days), st.sampled_from(["S1", "S2"]),
                  st.sampled_from(["K1", "K2"]), st.sampled_from(["DISCOUNT", "bundle"]), st.none()),
        max_size=8,
    ),
)
def test_dedup_position_keeps_snapshot_count(spark, snaps, promos):
    calendar = spark.createDataFrame(
        [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1, 1, 1, 2024, False, 1, "Jan", False) for i in range(20)],
        SCHEMAS["calendar"],
    )
    inv = spark.createDataFrame(snaps, SCHEMAS["inventory"])
    pro = spark.createDataFrame(promos, SCHEMAS["promos"])
    dedup = stock.inventory_position(inv, pro, calendar, dedupe_promos=True)
    full = stock.inventory_position(inv, pro, calendar)
    assert dedup.count() == len(snaps)
    covering = 0
    for d, store, sku, *_ in snaps:
        n = sum(1 for s, e, ps, pk, *_ in promos if s and e and ps == store and pk == sku and s <= d <= e)
        covering += max(n, 1)
    assert full.count() == covering


@SETTINGS
@given(
    daily=st.lists(st.tuples(days, ids, skus, qty), min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1], r[2])),
    extra=st.lists(st.tuples(days, ids, skus), max_size=10),
    parts=st.integers(2, 6),
)
def test_demand_features_do_not_depend_on_partitioning(spark, daily, extra, parts):
    from shelfwise.operators import features

    calendar = spark.createDataFrame(
        [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 1, 1, 1, 2024, False, 1, "Jan", i % 7 == 0) for i in range(20)],
        SCHEMAS["calendar"],
    )
    d = spark.createDataFrame(
        [(a, b, c, q, None) for a, b, c, q in daily],
        "d date, store_id string, sku_id string, qty decimal(22,3), revenue decimal(22,2)",
    )
    # Repeated position rows make tied feature rows, which must be identical.
    pos = spark.createDataFrame(
        [(a, b, c, None, None, True) for a, b, c in extra] * 2,
        "d date, store_id string, sku_id string, on_hand decimal(12,3), on_order decimal(12,3), promo_active boolean",
    )
    one = features.demand_features(d.coalesce(1), calendar, pos.coalesce(1)).collect()
    many = features.demand_features(d.repartition(parts), calendar, pos.repartition(parts)).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))
