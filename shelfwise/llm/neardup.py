"""Near-duplicate documents by a chosen-path set similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.hashing import mix, shingle_hashes, text_slices, word_hashes
from shelfwise.llm.tables import corpus_table, cut, workers_ready

SHINGLE_WORDS = 5
# Least similarity of linked documents, in hundredths: 100 * |A and B| >= 85 * |A or B|.
MIN_PERCENT = 85
# Independent trees. Two documents at similarity s share a node of depth d in one tree with
# probability s^d; with 12 trees of depth 2 a pair at 0.85 is missed twice in ten million.
TREES = 12
DEPTHS = (2, 3)
# Documents compared exhaustively in one node. Larger nodes branch once more; what is still
# larger is first held against some of its own members, and what they leave apart is compared
# with the whole node in tiles of this many documents, so nothing is left out.
NODE_SIZE = 512
# Places of documents in tiles that are sent to every task (about 50 bytes each), so that the texts
# of all documents need not be shuffled for a few of them. More places are joined by a shuffle.
SENT_PLACES = 500_000


def _document_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, raw, offsets in text_slices(column):
        hashes, bounds = shingle_hashes(*word_hashes(raw, offsets), size)
        for i in range(len(bounds) - 1):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def _paths(shingles: np.ndarray) -> list[int]:
    """The node keys of one set: for every tree, the nodes it reaches at each depth of ``DEPTHS``.

    A node's own key seeds the next choice, so all documents in it rank their
    shingles alike and follow the smallest to the next depth.
    """
    nodes, keys = np.arange(1, TREES + 1, dtype=np.uint64), []
    for depth in range(1, DEPTHS[-1] + 1):
        seeds = mix(nodes)[:, None]
        # All trees at once, over runs of shingles that bound the memory of a long text.
        least = [mix(shingles[None, i : i + 65536] ^ seeds).min(axis=1) for i in range(0, len(shingles), 65536)]
        nodes = mix(np.min(least, axis=0) + np.uint64(depth))
        if depth in DEPTHS:
            keys.append(nodes.view(np.int64))
    return np.stack(keys, axis=1).ravel().tolist()


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, marks, nodes = [], [], []
            for own in _document_sets(batch.column("text"), size):
                counts.append(len(own))
                if len(own):
                    # Two independent sums over the set stand for its contents.
                    marks.append(b"".join(mix(own + np.uint64(k)).sum(dtype=np.uint64).tobytes() for k in (1, 2)))
                    nodes.append(_paths(own))
                else:
                    marks.append(None)
                    nodes.append([])
            yield pa.record_batch(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(marks, pa.binary()),
                    pa.array(nodes, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "mark", "nodes"],
            )

    return run


def _shared_nodes(classes: DataFrame) -> DataFrame:
    """The nodes in which each document meets others: ``doc_id, node, crowd`` (the node's size).

    Of each tree a document takes the shallowest node that is small enough, or the deepest.
    Nodes are named after their members: where several trees bring the same documents
    together, they are compared once.
    """
    depths = len(DEPTHS)
    reached = classes.select("doc_id", F.posexplode("nodes").alias("at", "node"))
    crowds = reached.groupBy("node").agg(F.count("*").alias("crowd"), F.bit_xor(F.xxhash64("doc_id")).alias("members")).where("crowd > 1")
    met = reached.join(crowds, "node").withColumn("level", F.col("at") % depths)
    fits = (F.col("crowd") <= NODE_SIZE) | (F.col("level") == depths - 1)
    return (
        met.where(fits)
        .groupBy("doc_id", F.floor(F.col("at") / depths).alias("tree"))
        .agg(F.min(F.struct("level", "members", "crowd")).alias("n"))
        .select("doc_id", F.col("n.members").alias("node"), "n.crowd")
        .distinct()
    )


def _blocks(size: Column) -> Column:
    """Blocks of half a node in ``size`` documents: a tile of two blocks is as large as a node."""
    return F.ceil(size * 2 / NODE_SIZE).cast("int")


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _first_tiles(nodes: DataFrame) -> DataFrame:
    """``doc_id, node``: small nodes as they are; of crowded ones, every document meets those of the first block."""
    blocks = F.when(F.col("crowd") <= NODE_SIZE, 1).otherwise(_blocks(F.col("crowd")))
    tile = "if(own = 0, transform(sequence(0, blocks - 1), j -> concat_ws(':', node, j)), array(concat_ws(':', node, own)))"
    return nodes.withColumn("blocks", blocks).withColumn("own", _block(F.col("blocks"))).select("doc_id", F.explode(F.expr(tile)).alias("node"))


def _left_tiles(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, node``: tiles in which the documents that crowded nodes still leave apart meet all others there.

    ``groups`` is the grouping so far. Links within the largest group of a node
    would change nothing, so only the documents outside it are compared again.
    """
    crowded = nodes.where(F.col("crowd") > NODE_SIZE).join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    sizes = crowded.groupBy("node", "group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("node").agg(F.max(F.struct("size", "group")).alias("top"), F.sum("size").alias("all"))
    left = largest.select("node", F.col("top.group").alias("top"), (F.col("all") - F.col("top.size")).alias("left")).where("left > 0")
    rows = (
        crowded.join(left, "node")
        .withColumn("rows", _blocks(F.col("left")))
        .withColumn("blocks", _blocks(F.col("crowd")))
        .withColumn("row", _block(F.col("rows")))
        .withColumn("own", _block(F.col("blocks")))
    )
    met = F.expr("transform(sequence(0, rows - 1), i -> concat_ws(':', node, 'left', i, own))")
    again = F.expr("transform(sequence(0, blocks - 1), j -> concat_ws(':', node, 'left', row, j))")
    tiles = F.when(F.col("group") == F.col("top"), met).otherwise(F.array_union(met, again))
    return rows.select("doc_id", F.explode(tiles).alias("node"))


def _sets_by_node(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nodes = batch.column("doc_id").to_pylist(), batch.column("nodes").to_pylist()
            out: tuple[list, list, list] = ([], [], [])
            held = 0
            for doc, where, own in zip(ids, nodes, _document_sets(batch.column("text"), size), strict=True):
                data = own.tobytes()
                for node in where:
                    out[0].append(node)
                    out[1].append(doc)
                    out[2].append(data)
                    held += len(data)
                if held > 8 << 20:
                    yield _node_batch(out)
                    out, held = ([], [], []), 0
            yield _node_batch(out)

    return run


def _node_batch(columns: tuple[list, list, list]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary()), strict=True)],
        names=["node", "doc_id", "shingles"],
    )


def linked_groups(ids: list[int], sets: list[np.ndarray], percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links among a few documents, as (member, smallest member of its group), from their full sets.

    Every pair is held against the threshold in exact integers. Documents that
    share too few shingles with all others together drop out first.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    alive = np.arange(len(sets))
    tokens, owner = np.concatenate(sets), np.repeat(alive, sizes)
    _, column, seen = np.unique(tokens, return_inverse=True, return_counts=True)
    while True:
        common = np.bincount(owner, weights=seen[column] > 1, minlength=len(sets)).astype(np.int64)
        still = alive[100 * common[alive] >= percent * sizes[alive]]
        if len(still) == len(alive):
            break
        alive = still
        keep = np.isin(owner, alive)
        owner, column = owner[keep], column[keep]
        seen = np.bincount(column, minlength=len(seen))
    if len(alive) < 2:
        return []
    place = np.zeros(len(sets), dtype=np.int64)
    place[alive] = np.arange(len(alive))
    keep = seen[column] > 1
    row, column = place[owner[keep]], np.unique(column[keep], return_inverse=True)[1]
    both = np.zeros((len(alive), len(alive)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((len(alive), 4096), dtype=np.float32)
        block[row[a:b], column[a:b] - low] = 1
        both += block @ block.T
    both = both.astype(np.int64)
    near = 100 * both >= percent * (sizes[alive][:, None] + sizes[alive][None, :] - both)
    names = np.array(ids, dtype=np.int64)[alive]
    group = names.copy()
    while True:
        lower = np.where(near, group[None, :], np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(lower, group)
        if (lower == group).all():
            break
        group = lower
    return [(int(n), int(g)) for n, g in zip(names, group, strict=True) if n != g]


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(ids: list[int], sets: list[np.ndarray]) -> None:
            if len(ids) > 1:
                links.extend(linked_groups(ids, sets, percent))

        node, ids, sets, links = None, [], [], []
        for batch in batches:
            for key, doc, data in zip(*(batch.column(c) for c in ("node", "doc_id", "shingles")), strict=True):
                key = key.as_py()
                if key != node:
                    close(ids, sets)
                    node, ids, sets = key, [], []
                ids.append(doc.as_py())
                sets.append(np.frombuffer(data.as_buffer(), dtype=np.uint64).copy())
            yield _link_batch(links)
            links.clear()
        close(ids, sets)
        yield _link_batch(links)

    return run


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = list(dict.fromkeys(links))
    return pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose word shingles overlap: ``doc_id, n_shingles, component_id, kept``.

    A document is its set of distinct ``size``-word shingles, A-Z lower-cased
    (with fewer words, all of them as one shingle). Documents at a Jaccard
    similarity of at least ``percent`` hundredths are linked, groups are the
    connected components, and the smallest ``doc_id`` of a group is kept.

    Equal sets first become one class, held by its smallest id. Each class
    then walks ``TREES`` random trees, choosing at every node the branch of its
    smallest shingle, so that similar classes meet in small nodes; there all
    pairs are compared on their full sets. Near copies of one text crowd a node
    however far it branches: they are linked through a few of them, and only
    what stays apart is compared with all others, so the work grows with the
    copies and not with their pairs. A null, empty or blank text has no
    shingles and stays alone, as does a row without ``doc_id`` (null
    component, kept). Rows repeated under one id are one document. Other
    columns are ignored; no rows give no rows.
    """
    workers_ready(documents)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = cut(texts.mapInArrow(_signatures(size), "doc_id long, n_shingles long, mark binary, nodes array<long>"))
    classes = (
        signed.where("mark is not null and doc_id is not null").groupBy("mark").agg(F.min("doc_id").alias("class_id"))
    )
    member = cut(
        signed.join(classes, "mark", "left").select(
            "doc_id", "n_shingles", "class_id", F.when(F.col("doc_id") == F.col("class_id"), F.col("nodes")).alias("nodes")
        )
    )
    nodes = cut(_shared_nodes(member.where("nodes is not null").dropDuplicates(["doc_id"])))

    def links(tiles: DataFrame, few: bool = False) -> DataFrame:
        met = tiles.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
        met = F.broadcast(met) if few else met
        sets = texts.join(met, "doc_id").mapInArrow(_sets_by_node(size), "node string, doc_id long, shingles binary")
        return sets.repartition("node").sortWithinPartitions("node").mapInArrow(_compare(percent), "a long, b long")

    groups = connected_components(links(_first_tiles(nodes)))
    left = cut(_left_tiles(nodes, groups.withColumnRenamed("node", "doc_id")))
    if places := left.count():
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(links(left, places <= SENT_PLACES).unionByName(known))
    groups = groups.select(F.col("node").alias("class_id"), "component")
    found = F.coalesce("component", "class_id", "doc_id")
    return member.join(groups, "class_id", "left").select(
        "doc_id",
        "n_shingles",
        found.alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole documents table, with the one document of each to keep."""
    return near_duplicates(corpus_table(spark, root, "documents"))
