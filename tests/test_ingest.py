import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfwise.plans import ingest
from shelfwise.sources import feed
from shelfwise.sources.tables import read_table

HEADER = "txn_ts,store_id,sku_id,qty,revenue"
NUM = re.compile(r"^-?(\d+)(?:\.(\d+))?$")


def _fits(text, precision, scale):
    m = NUM.match(text or "")
    if not m:
        return False
    whole = m.group(1).lstrip("0")
    frac = (m.group(2) or "").rstrip("0")
    return len(whole) <= precision - scale and len(frac) <= scale


def _when(text):
    if not re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", text or ""):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _no_constants(_):
    raise ValueError


def brute_force(source_file, payload):
    """Straight reading of the feed rules, line by line."""
    if payload.strip() in ("", HEADER):
        return "ignored", None
    if source_file.endswith(".csv"):
        parts = payload.split(",")
        if len(parts) != 5:
            return "rejected", None
        fields = [p.strip() for p in parts]
    elif source_file.endswith(".jsonl"):
        try:
            obj = json.loads(payload, parse_float=str, parse_int=str, parse_constant=_no_constants)
        except ValueError:
            return "rejected", None
        keys = ["txn_ts", "store_id", "sku_id", "qty", "revenue"]
        if not isinstance(obj, dict) or any(k not in obj for k in keys):
            return "rejected", None
        fields = [obj[k].strip() if isinstance(obj[k], str) else None for k in keys]
    else:
        return "rejected", None
    ts, store, sku, qty, rev = fields
    when = _when(ts)
    if when is None or not store or not sku or not _fits(qty, 12, 3) or not _fits(rev, 12, 2):
        return "rejected", None
    return "good", (when, store, sku, Decimal(qty).quantize(Decimal("0.001")), Decimal(rev).quantize(Decimal("0.01")))


# Made-up feed lines for the test, covering each defect the files can carry.
ODD_LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "2024-02-28 07:17:50,ST00001,SKU-1,1,2.58"),
    ("a.csv", 3, "   "),
    ("a.csv", 4, " " + HEADER + " "),
    ("a.csv", 5, "28/02/2024 07:42,ST00001,SKU-1,2,5.16"),
    ("a.csv", 6, "2024-02-30 07:00:00,ST00001,SKU-1,2,5.16"),
    ("a.csv", 7, "2024-02-28 07:00:00, st00001 ,SKU-1 ,0.500,0.66"),
    ("a.csv", 8, "2024-02-28 07:00:00,ST00001,,1,5.28"),
    ("a.csv", 9, "2024-02-28 07:00:00,ST00001,SKU-1,1,2,52"),
    ("a.csv", 10, "2024-02-28 07:00:00,ST00001,SKU-1,n/a,2.52"),
    ("a.csv", 11, "2024-02-28 07:00:00,ST00001,SKU-1,1,$2.95"),
    ("a.csv", 12, "2024-02-28 07:00:00,ST00001,SKU-1,1,1e400"),
    ("a.csv", 13, "2024-02-28 07:00:00,ST00001,SKU-1,1.2345,1.00"),
    ("a.csv", 14, "2024-02-28 07:00:00,ST00001,SKU-1,-1,-2.50"),
    ("a.csv", 15, "2024-02-28 24:00:00,ST00001,SKU-1,1,1.00"),
    ("a.csv", 16, "2024-02-28 07:00:00,ST00001,SKU-1,1234567890,1.00"),
    ("b.jsonl", 1, '{"txn_ts": "2024-10-05 07:01:08", "store_id": "ST1", "sku_id": "SKU-2", "qty": 2, "revenue": "9.76"}'),
    ("b.jsonl", 2, '{"txn_ts": "2024-10-05 07:01:08", "store_id": "ST1", "sku_id": "SKU-2", "qty": 1e2, "revenue": "9.76"}'),
    ("b.jsonl", 3, '{"txn_ts": "2024-10-05 07:01:08", "store_id": "ST1", "sku_id": "SKU-2", "qty": 2'),
    ("b.jsonl", 4, '{"txn_ts": "2024-10-05 07:01:08", "store": "ST1", "sku_id": "SKU-2", "qty": 2, "revenue": "1"}'),
    ("b.jsonl", 5, '{"txn_ts": "2024-10-05 07:01:08", "store_id": "ST1", "sku_id": "SKU-2", "qty": 2, "revenue": "1", "x": 1}'),
    ("b.jsonl", 6, '{"txn_ts": "2024-10-05 07:01:08", "store_id": "ST1", "sku_id": "SKU-2", "qty": 2, "revenue": "1"} x'),
    ("b.jsonl", 7, '{"txn_ts": "2024-10-05 07:01:08", "store_id": "ST1", "sku_id": "SKU-2", "qty": 1.50, "revenue": "1,5"}'),
    ("b.jsonl", 8, '{"txn_ts": "2024-10-05 07:01:08", "store_id": "ST1", "sku_id": "SKU-2", "qty": NaN, "revenue": "1"}'),
    ("b.jsonl", 9, ""),
    ("c.txt", 1, "2024-02-28 07:17:50,ST00001,SKU-1,1,2.58"),
]


def _spark_statuses(spark, lines):
    df = spark.createDataFrame(lines, "source_file string, line_no int, payload string")
    rows = feed.classify_lines(df).collect()
    return {
        (r.source_file, r.line_no): (
            r.status,
            None if r.status != "good" else (r.txn_ts, r.store_id, r.sku_id, r.qty, r.revenue),
        )
        for r in rows
    }


def test_odd_lines_match_rules(spark):
    got = _spark_statuses(spark, ODD_LINES)
    want = {(f, n): brute_force(f, p) for f, n, p in ODD_LINES}
    assert got == want
    assert got[("a.csv", 7)][1][1:3] == ("st00001", "SKU-1")
    assert got[("b.jsonl", 5)][0] == "good"
    assert got[("b.jsonl", 2)][0] == "rejected"
    assert got[("b.jsonl", 6)][0] == "rejected"


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_feed_matches_rules(spark, request, scale):
    root = request.getfixturevalue(scale)
    lines = [tuple(r) for r in read_table(spark, root, "sales_feed").collect()]
    assert _spark_statuses(spark, lines) == {(f, n): brute_force(f, p) for f, n, p in lines}


def test_ingest_rerun_adds_nothing(spark, small):
    first = ingest.ingest_sales_feed(spark, small).count()
    rejects = ingest.sales_feed_rejects(spark, small).count()
    again = ingest.ingest_sales_feed(spark, small).count()
    total = read_table(spark, small, "sales_feed").count()
    ignored = sum(1 for r in read_table(spark, small, "sales_feed").collect() if r.payload.strip() in ("", HEADER))
    assert first == again
    assert first + rejects + ignored == total


def _brute_force_duplicates(lines):
    content = defaultdict(list)
    for f, n, p in lines:
        content[f].append((n, p))
    groups = defaultdict(list)
    for f, rows in content.items():
        groups[tuple(sorted(rows))].append(f)
    want = set()
    for files in groups.values():
        if len(files) > 1:
            first = min(files)
            want |= {(f, first, len(content[f])) for f in files if f != first}
    return want


def test_duplicate_files_match_brute_force(spark, small):
    # Made-up files: exact resends, a copy with one changed line, a copy with one line
    # more, a copy with lines renumbered, and three copies of one file.
    base = [(n, f"2024-01-01 10:00:0{n},ST1,SKU-{n},1,1.00") for n in range(1, 6)]
    lines = []
    for name, rows in [
        ("in/a.csv", base),
        ("in/batch_resend_a.csv", base),
        ("in/b.csv", base[:4] + [(5, "changed")]),
        ("in/c.csv", base + [(6, "extra")]),
        ("in/d.csv", [(n + 1, p) for n, p in base]),
        ("in/e.csv", base[:2]),
        ("in/e2.csv", base[:2]),
        ("in/e3.csv", base[:2]),
    ]:
        lines += [(name, n, p) for n, p in rows]
    real = [tuple(r) for r in read_table(spark, small, "sales_feed").collect()]
    lines += real
    df = spark.createDataFrame(lines, "source_file string, line_no int, payload string")
    got = {tuple(r) for r in feed.duplicate_files(df).collect()}
    want = _brute_force_duplicates(lines)
    assert got == want
    assert ("in/batch_resend_a.csv", "in/a.csv", 5) in got and ("in/e3.csv", "in/e.csv", 2) in got
