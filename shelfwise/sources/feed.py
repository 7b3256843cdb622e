"""Parsing of raw sales-file lines into typed sales rows and rejects.

Stores drop CSV and JSON-lines files; each line arrives as (source_file,
line_no, payload). A line is ignored when it is blank or repeats the header,
good when all five fields parse, and rejected otherwise. CSV lines are split
and validated with JVM-side string functions. JSON lines need a strict parser
that keeps numbers exactly as written (Spark's JSON functions normalise ``1e2``
to ``100.0`` and accept trailing garbage), so only those lines go through a
small Arrow-batched Python parse; the typing and validation that follow are
again plain column expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import ship_package
from shelfwise.sources.batches import CommittedBatches

FIELDS = ("txn_ts", "store_id", "sku_id", "qty", "revenue")
HEADER = ",".join(FIELDS)
# Leading or trailing ASCII whitespace and Unicode space separators (such as the no-break space).
_EDGE_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_DECIMAL_PATTERN = r"^-?(\d+)(?:\.(\d+))?$"

GOOD_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("qty", T.DecimalType(12, 3)),
        T.StructField("revenue", T.DecimalType(12, 2)),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)
_JSON_FIELDS = T.StructType([T.StructField(name, T.StringType()) for name in FIELDS])


def strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def _reject_constant(_text):
    raise ValueError("not a JSON number")


def _json_record(payload):
    """The five fields of one JSON object as text, numbers as written; None when invalid."""
    try:
        obj = json.loads(payload, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError):
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in FIELDS):
        return None
    values = [obj[k] for k in FIELDS]
    return {k: (v if isinstance(v, str) else None) for k, v in zip(FIELDS, values)}


@F.pandas_udf(_JSON_FIELDS)
def json_fields(payloads: pd.Series) -> pd.DataFrame:
    """Arrow-batched strict JSON parse of sales lines into five text fields (all null when invalid)."""
    empty = dict.fromkeys(FIELDS)
    rows = [_json_record(p) or empty for p in payloads]
    return pd.DataFrame(rows, columns=list(FIELDS))


def _fits_decimal(text: Column, precision: int, scale: int) -> Column:
    """Whether ``text`` is a plain decimal representable in decimal(precision, scale) without rounding."""
    whole = F.regexp_replace(F.regexp_extract(text, _DECIMAL_PATTERN, 1), "^0+", "")
    frac = F.regexp_replace(F.regexp_extract(text, _DECIMAL_PATTERN, 2), "0+$", "")
    return (
        text.rlike(_DECIMAL_PATTERN)
        & (F.length(whole) <= precision - scale)
        & (F.length(frac) <= scale)
    )


def _timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz; null unless it is a real time written that way."""
    part = [F.regexp_extract(text, _TS_PATTERN, i).try_cast("int") for i in range(1, 7)]
    in_range = text.rlike(_TS_PATTERN) & part[3].between(0, 23) & part[4].between(0, 59) & part[5].between(0, 59)
    made = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(8,6)"))
    return F.when(in_range, made)


def _typed(fields: DataFrame) -> DataFrame:
    """Validate and type the five text fields; adds ``status`` (good, rejected or ignored)."""
    ts = _timestamp(F.col("f_txn_ts"))
    good = (
        ts.isNotNull()
        & (F.length("f_store_id") > 0)
        & (F.length("f_sku_id") > 0)
        & _fits_decimal(F.col("f_qty"), 12, 3)
        & _fits_decimal(F.col("f_revenue"), 12, 2)
    )
    good = F.coalesce(good, F.lit(False)) & ~F.col("_ignored")
    status = F.when(F.col("_ignored"), F.lit("ignored")).when(good, F.lit("good")).otherwise(F.lit("rejected"))
    return fields.select(
        "source_file", "line_no", "payload",
        status.alias("status"),
        F.when(good, ts).alias("txn_ts"),
        F.when(good, F.col("f_store_id")).alias("store_id"),
        F.when(good, F.col("f_sku_id")).alias("sku_id"),
        F.when(good, F.col("f_qty").try_cast("decimal(12,3)")).alias("qty"),
        F.when(good, F.col("f_revenue").try_cast("decimal(12,2)")).alias("revenue"),
    )


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with its ``status`` and, for good lines, its typed fields.

    Lines are ignored when blank or a repeated header; CSV lines must split into
    exactly five fields; JSON lines must be one object carrying the five keys.
    After trimming blanks a line is good when the time is a real
    ``yyyy-MM-dd HH:mm:ss``, both ids are non-empty and the amounts are plain
    decimals that fit decimal(12,3) and decimal(12,2) without rounding.
    """
    ship_package(feed.sparkSession)
    trimmed = strip_blanks(F.col("payload"))
    marked = feed.withColumn("_ignored", (trimmed == "") | (trimmed == HEADER))
    is_csv = F.col("source_file").endswith(".csv")
    is_json = F.col("source_file").endswith(".jsonl") & ~is_csv

    # Read once: only the lines of JSON files are handed to the JSON parser.
    split = marked.withColumn("_parts", F.when(is_csv, F.split("payload", ",", -1))).withColumn(
        "_json", json_fields(F.when(is_json, F.col("payload")))
    )
    fields = [
        strip_blanks(F.when(F.size("_parts") == len(FIELDS), F.col("_parts")[i]).when(is_json, F.col(f"_json.{name}"))).alias(f"f_{name}")
        for i, name in enumerate(FIELDS)
    ]
    return _typed(split.select("source_file", "line_no", "payload", "_ignored", *fields))


def good_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "good").select(*GOOD_SCHEMA.fieldNames())


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "rejected").select(*REJECT_SCHEMA.fieldNames())


def commit_lines(store: CommittedBatches, batch: str, lines: DataFrame) -> bool:
    """Classify ``lines`` in one pass and commit their good rows, their rejects and the files they came from.

    They go to the tables ``sales``, ``quarantine`` and ``files`` of ``store``;
    False when the batch was already committed.
    """
    classified = classify_lines(lines).persist()
    try:
        files = classified.select("source_file").distinct()
        return store.write(batch, {"sales": good_lines(classified), "quarantine": rejected_lines(classified), "files": files})
    finally:
        classified.unpersist()


def duplicate_files(feed: DataFrame) -> DataFrame:
    """Files delivered more than once under different names.

    Files are grouped by a fingerprint (line count and two independent 64-bit
    hashes folded over (line_no, payload)); each file is then checked line by
    line against the smallest-named file of its group, so the result is exact
    and no pairs beyond one per file are formed.
    """
    prints = feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "payload")).alias("_h1"),
        F.bit_xor(F.xxhash64("payload", "line_no", F.lit("x"))).alias("_h2"),
    )
    groups = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min("source_file").alias("same_as"), F.count(F.lit(1)).alias("_files")
    ).where(F.col("_files") > 1)
    members = prints.join(groups, ["lines", "_h1", "_h2"], "inner").where(F.col("source_file") != F.col("same_as"))
    lines = feed.select("source_file", "line_no", "payload")
    rep = lines.select(F.col("source_file").alias("same_as"), "line_no", F.col("payload").alias("_rep"))
    checked = (
        members.select("source_file", "same_as", "lines")
        .join(lines, "source_file", "inner")
        .join(rep, ["same_as", "line_no"], "left")
        .groupBy("source_file", "same_as", "lines")
        .agg(F.count(F.when(F.col("payload") == F.col("_rep"), F.lit(1))).alias("_equal"))
    )
    return checked.where(F.col("_equal") == F.col("lines")).select("source_file", "same_as", "lines")
