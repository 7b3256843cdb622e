"""Benchmark decontamination: a broadcast set of normalised test n-grams against every window of the training texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.hashing import NOT_ALPHANUMERIC, mix, text_slices, word_hashes
from shelfwise.llm.tables import corpus_table, cut, workers_ready

WINDOW_WORDS = 10
# Test windows broadcast at once, about 200 bytes each in a worker. A larger benchmark is searched for slice by slice.
SET_WINDOWS = 250_000
# Bits of the table that a window's hash is looked up in before its words are.
_TABLE_BITS = 22

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

FOUND = "struct<n_words:long,runs:array<struct<start:int,end:int>>,items:array<string>>"
_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", _RUNS), ("items", pa.list_(pa.string()))])


def words(text: str | None) -> list[str]:
    """The normalised words of a text: runs of ASCII digits, letters and all characters beyond ASCII, A-Z lower-cased."""
    return _WORDS.findall((text or "").translate(_LOWER))


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every window of the test items: ``window`` (its words joined by spaces), ``n`` (their number) and ``items``.

    A window is ``size`` consecutive words; an item with fewer, but not none, is one window.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    windows = F.transform(starts, lambda i: F.slice("words", i, F.lit(size)))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), split.alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(windows).alias("words"))
        .groupBy(F.array_join("words", " ").alias("window"), F.size("words").alias("n"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` word hashes: one sum over running totals, however long the run."""
    up, down = _steps(1 << max(16, int(len(hashes)).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1])


@lru_cache(maxsize=1)
def _steps(length: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    powers = [np.full(length, b, dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
    return np.multiply.accumulate(powers[0]), np.multiply.accumulate(powers[1])


class _TestSet:
    """The broadcast windows: the exact words of each, and for each length the hashes that sort out most other windows."""

    def __init__(self, rows: list[tuple[str, int, list[str]]]):
        self.windows = {window: items for window, _, items in rows}
        self.hashes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted({n for _, n, _ in rows}):
            own, found = pa.array([window for window, n, _ in rows if n == size]), []
            for _, raw, offsets in text_slices(own):
                words_of, bounds = word_hashes(raw, offsets, NOT_ALPHANUMERIC)
                found.append(_window_hashes(words_of, size)[bounds[:-1]])
            exact = np.unique(np.concatenate(found))
            table = np.zeros(1 << _TABLE_BITS, dtype=bool)
            table[exact >> np.uint64(64 - _TABLE_BITS)] = True
            self.hashes[size] = table, exact

    def search(self, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the runs of words that occur in the set, and the items they come from."""
        for first, raw, offsets in text_slices(column):
            hashes, bounds = word_hashes(raw, offsets, NOT_ALPHANUMERIC)
            likely: dict[int, list[tuple[int, int]]] = {}
            for size, (table, exact) in self.hashes.items():
                if len(hashes) < size:
                    continue
                own = _window_hashes(hashes, size)
                at = np.flatnonzero(table[own >> np.uint64(64 - _TABLE_BITS)])
                at = at[np.isin(own[at], exact)]
                row = np.searchsorted(bounds, at, side="right") - 1
                inside = at + size <= bounds[row + 1]
                for i, start in zip(row[inside].tolist(), (at - bounds[row])[inside].tolist(), strict=True):
                    likely.setdefault(i, []).append((start, start + size))
            for i, n in enumerate(np.diff(bounds).tolist()):
                yield n, *(self._verified(column[first + i].as_py(), likely[i]) if i in likely else ([], set()))

    def _verified(self, text: str, likely: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], set[str]]:
        own, runs, items = words(text), [], set()
        for start, end in likely:
            found = self.windows.get(" ".join(own[start:end]))
            if found is not None:
                runs.append((start, end))
                items.update(found)
        return joined(runs), items


def joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few runs as possible, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def find_test_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with ``found``: where their texts repeat the test items of ``benchmark`` (``item_id, text``).

    ``found.n_words`` counts the words of the whole text, ``found.runs`` the
    stretches of words (from ``start`` up to ``end``, counted from 0) that lie in
    a window of ``size`` words that a test item has too, and ``found.items``
    names these items in order. An item with fewer words is one window. Repeated
    items count once; items without an id are found but not named, and those
    without words never. A null or empty text has no words. An existing column ``found`` is replaced.

    The distinct test windows are broadcast, ``SET_WINDOWS`` at a time: a larger
    benchmark takes several passes, with the texts and what was found so far
    stored between them, so no worker holds more.
    """
    workers_ready(documents)
    windows = cut(item_windows(benchmark, size))
    slices = max(1, -(-windows.count() // SET_WINDOWS))
    found = documents.withColumn("found", F.lit(None).cast(FOUND))
    for k in range(slices):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(slices)) == k)
        rows = [tuple(r) for r in part.select("window", "n", "items").collect()]
        search = _searcher(documents.sparkSession.sparkContext.broadcast(rows))
        found = found.withColumn("found", F.arrow_udf(search, FOUND)("text", "found"))
        if k < slices - 1:
            found = cut(found)
    return found


def _searcher(shared: Broadcast):
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tests = _TestSet(shared.value)
        for texts, earlier in batches:
            rows = []
            for (n, runs, items), old in zip(tests.search(texts), earlier.to_pylist(), strict=True):
                if old:
                    runs = joined(runs + [(r["start"], r["end"]) for r in old["runs"]])
                    items = items.union(old["items"])
                rows.append({"n_words": n, "runs": [{"start": a, "end": b} for a, b in runs], "items": sorted(items)})
            yield pa.array(rows, _FOUND)

    return search


def without_test_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with every passage that a test item has too cut out of ``text``; all rows and all other text stay."""

    def clean(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            if cuts:
                places = [m.span() for m in _WORDS.finditer(text.translate(_LOWER))]
                for run in reversed(cuts):
                    text = text[: places[run["start"]][0]] + text[places[run["end"] - 1][1] :]
            out.append(text)
        return pa.array(out, pa.string())

    found = find_test_passages(documents, benchmark, size)
    return found.withColumn("text", F.arrow_udf(clean, "string")("text", "found.runs")).select(*documents.columns)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``documents`` whose text shares no window with a test item."""
    return find_test_passages(documents, benchmark, size).where(F.size("found.runs") == 0).select(*documents.columns)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = find_test_passages(documents, corpus_table(spark, root, "benchmark"))
    hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), "found.items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
