"""SimHash fingerprints and the search for all fingerprints within a Hamming radius."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hashing import mix, text_slices, word_hashes
from shelfwise.llm.tables import workers_ready

BITS = 128
# Differing bits up to which two fingerprints count as near.
RADIUS = 6
# The fingerprint is cut into this many blocks. Six bits can spoil six of eight, so two stay equal.
BLOCKS = 8
# Distinct words that vote at once, about 1 KB each.
VOTING_TERMS = 1 << 14
# Query fingerprints whose tables (about 2 KB each) are broadcast; more are joined by shuffling both sides.
BROADCAST_QUERIES = 20_000

_MARKS = "fingerprints of all columns"


def _vote(words: np.ndarray) -> np.ndarray:
    """The two halves of the fingerprint of one text's word hashes."""
    terms, counts = np.unique(words, return_counts=True)
    # Whole-number weights keep every sum exact, so equal texts agree on any machine.
    weights = np.rint(16 * np.log2(1 + counts))
    votes = np.zeros(BITS)
    for i in range(0, len(terms), VOTING_TERMS):
        part = terms[i : i + VOTING_TERMS]
        both = np.stack([part, mix(part ^ np.uint64(BITS))], axis=1)
        votes += weights[i : i + VOTING_TERMS] @ np.unpackbits(both.view(np.uint8), axis=1, bitorder="little").astype(np.float64)
    return np.packbits(2 * votes > weights.sum(), bitorder="little").view(np.int64)


def _of_texts(texts: pa.Array) -> pa.Array:
    out = np.zeros((len(texts), 2), dtype=np.int64)
    for first, raw, offsets in text_slices(texts):
        words, bounds = word_hashes(raw, offsets)
        for i in np.flatnonzero(np.diff(bounds)):
            out[first + i] = _vote(words[bounds[i] : bounds[i + 1]])
    return pa.StructArray.from_arrays([pa.array(out[:, k]) for k in (0, 1)], names=["hi", "lo"])


def fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``documents`` with a fingerprint (struct of longs ``hi`` and ``lo``) for each text column.

    ``columns`` maps text columns to the names of their fingerprints. Every
    distinct word of the whole text, A-Z lower-cased, votes with its hash: each
    bit gets the sign of the sum, weighted by the logarithm of the word's count.
    Equal texts have equal fingerprints; null, empty and blank texts have all bits 0.
    Existing columns of the new names are replaced.
    """
    workers_ready(documents)
    names = list(columns.values())

    # One function for all columns, so that a task needs one Python worker.
    def mark(*texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([_of_texts(t) for t in texts], names=[f"f{i}" for i in range(len(texts))])

    shape = ", ".join(f"f{i} struct<hi:long,lo:long>" for i in range(len(names)))
    marks = F.arrow_udf(mark, shape)(*columns)
    marked = documents.select(*[documents[c] for c in documents.columns if c not in names], marks.alias(_MARKS))
    return marked.select(*[c for c in marked.columns if c != _MARKS], *[F.col(f"{_MARKS}.f{i}").alias(n) for i, n in enumerate(names)])


def as_hex(fingerprint: str) -> Column:
    """A fingerprint column as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(f"{fingerprint}.{half}")), 16, "0") for half in ("hi", "lo")]))


def distance(a: str, b: str) -> Column:
    """Differing bits of two fingerprint columns."""
    return sum((F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("hi", "lo")), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprint columns: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / BITS


def _tables(rows: DataFrame, column: str) -> DataFrame:
    """One row per permuted table: ``bucket`` holds the numbers of its two leading blocks, then the blocks themselves."""
    blocks = f"flatten(transform(array({column}.hi, {column}.lo), half -> transform(sequence(0, 3), k -> shiftrightunsigned(half, 16 * k) & 65535)))"
    keys = f"""flatten(transform(sequence(0, {BLOCKS - 2}), i -> transform(sequence(i + 1, {BLOCKS - 1}), j ->
        shiftleft(bigint({BLOCKS} * i + j), 32) + blocks[i] * 65536 + blocks[j])))"""
    return rows.withColumn("blocks", F.expr(blocks)).withColumn("bucket", F.explode(F.expr(keys))).drop("blocks")


def near_counts(documents: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many documents lie within ``radius`` bits of each query fingerprint: ``query, near_documents``.

    Both inputs hold a column ``fingerprint``; a query's own row counts too when
    it is among the documents. Equal fingerprints are one entry with a count.
    Each of the permuted tables leads with another pair of blocks; two
    fingerprints within the radius agree on at least one such pair, and meet in
    the first table where they do, so each match is found exactly once.
    """
    if radius > BLOCKS - 2:
        raise ValueError(f"at most {BLOCKS - 2} bits can differ with {BLOCKS} blocks")
    entries = documents.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    asked = queries.select(F.col("fingerprint").alias("query")).distinct()
    left, right = _tables(asked, "query").alias("q"), _tables(entries, "fingerprint").alias("e")
    if asked.count() <= BROADCAST_QUERIES:
        left = F.broadcast(left)
    met = left.join(right, (F.col("q.bucket") == F.col("e.bucket")) & (distance("query", "fingerprint") <= radius))
    # The first two equal blocks name the one table that reports the pair.
    equal = F.expr(
        f"""filter(sequence(0, {BLOCKS - 1}), k ->
            shiftrightunsigned(if(k < 4, query.hi ^ fingerprint.hi, query.lo ^ fingerprint.lo), 16 * (k % 4)) & 65535 = 0)"""
    )
    return (
        met.select("query", "copies", F.shiftright("q.bucket", 32).alias("table"), equal.alias("equal"))
        .where(f"table = {BLOCKS} * equal[0] + equal[1]")
        .groupBy("query")
        .agg(F.sum("copies").alias("near_documents"))
    )
