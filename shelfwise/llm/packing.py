"""Packing documents into training sequences by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.tables import corpus_table, workers_ready
from shelfwise.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
# Id that ends each document.
END_ID = 0
# Remainders packed together. A larger pool packs no tighter here, since pieces may be cut.
POOL_PIECES = 256

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, `offset` long, ids array<int>"
)


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Split ``lengths`` into ``windows`` groups of near-equal sums; returns the indexes of each group.

    Every length starts as a partition of its own with one filled part. The two
    partitions with the largest imbalance (largest less smallest part) are
    merged again and again, the largest part of one with the smallest of the
    other, so that opposing imbalances cancel. Ties go to the earlier length.
    """
    heap = [(-n, i, [n] + [0] * (windows - 1), [[i]] + [[] for _ in range(windows - 1)]) for i, n in enumerate(lengths)]
    if not heap:
        return [[] for _ in range(windows)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, a, own = heapq.heappop(heap)
        _, _, b, other = heapq.heappop(heap)
        sums = np.add(a, b[::-1])
        order = np.argsort(-sums, kind="stable").tolist()
        members = [x + y for x, y in zip(own, reversed(other), strict=True)]
        sums = sums[order].tolist()
        heapq.heappush(heap, (sums[-1] - sums[0], first, sums, [members[i] for i in order]))
    return heap[0][3]


def whole_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of uncut pieces, none above ``capacity``: one more window whenever one overflows."""
    if lengths and max(lengths) > capacity:
        raise ValueError("a piece is longer than a window")
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        groups = difference(lengths, windows)
        if all(sum(lengths[i] for i in g) <= capacity for g in groups):
            return [g for g in groups if g]
        windows += 1


def cut_windows(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (piece, from, to) with at most ``capacity`` tokens, as few as the total allows.

    Differencing gives near-equal windows; what still exceeds the capacity is
    cut off and moved to windows with room, so the count rises only with the total.
    """
    groups = difference(lengths, max(1, -(-sum(lengths) // capacity)))
    windows, spare = [], []
    for group in groups:
        room, window = capacity, []
        for i in group:
            take = min(room, lengths[i])
            if take:
                window.append((i, 0, take))
            if take < lengths[i]:
                spare.append((i, take, lengths[i]))
            room -= take
        windows.append((room, window))
    for room, window in windows:
        while room and spare:
            i, low, high = spare.pop()
            take = min(room, high - low)
            window.append((i, low, low + take))
            if low + take < high:
                spare.append((i, low + take, high))
            room -= take
    return [window for _, window in windows if window]


def _pack(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        # Ids are unique without a shuffle: the task's number in the upper bits, its own count in the lower.
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        pool: list[tuple] = []  # (doc_id, start, ids, doc_tokens) of pieces that fill no sequence alone

        def put(window: list[tuple]) -> None:
            nonlocal sequence
            at = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, at, ids if with_ids else None))
                at += len(ids)
            sequence += 1

        def settle(last: bool) -> None:
            """Pack the pool into full sequences; the tokens beyond them wait, or at the end form the last ones."""
            over = sum(len(p[2]) for p in pool) % capacity
            kept: list[tuple] = []
            while over:
                doc, start, ids, total = pool.pop()
                at = max(0, len(ids) - over)
                kept.append((doc, start + at, ids[at:], total))
                over -= len(ids) - at
                if at:
                    pool.append((doc, start, ids[:at], total))
            for window in cut_windows([len(p[2]) for p in pool], capacity) if pool else []:
                put([(pool[i][0], pool[i][1] + a, pool[i][2][a:b], pool[i][3]) for i, a, b in window])
            pool[:] = kept
            if last and pool:
                put(pool)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                full = len(ids) - len(ids) % capacity
                for start in range(0, full, capacity):
                    put([(doc, start, ids[start : start + capacity], len(ids))])
                if full < len(ids):
                    pool.append((doc, full, ids[full:].copy(), len(ids)))
                if len(pool) >= POOL_PIECES:
                    settle(last=False)
                if len(rows) >= 2048:
                    yield _rows(rows)
                    rows.clear()
        settle(last=True)
        yield _rows(rows)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(len(names))]
    ids = pa.array([None if r[7] is None else r[7].astype(np.int32) for r in rows], pa.list_(pa.int32()))
    return pa.record_batch([*columns, ids], names=[*names, "ids"])


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids and an end id, so a null or empty text is one
    token. Each piece says where it starts in its document and where it lies in
    its sequence; the pieces of a sequence leave no gap, and every id lies in
    exactly one piece. ``with_ids`` adds the ids themselves.

    Long documents fill sequences alone. The remainders of ``POOL_PIECES``
    documents at a time are spread over near-equal sequences by multiway
    differencing, and what does not fill one waits for the next pool: only the
    last sequence of a task can need padding. Rows keep the order of the input
    by tasks, nothing is shuffled, and a lost task is repeated alone. Repeated
    rows and rows without ``doc_id`` are packed like others; no rows give no rows.
    """
    workers_ready(documents)
    packed = documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        _pack(tokenizer_file(tokenizer), capacity, with_ids), PIECE_SCHEMA
    )
    return packed if with_ids else packed.drop("ids")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the documents table lies in the training sequences, with a checksum of its ids."""
    return pack_documents(corpus_table(spark, root, "documents"), with_ids=False)
