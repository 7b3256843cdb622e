"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import cut

# Consecutive nodes hashed into one parent.
FANOUT = 3
# Levels kept together: a block of FANOUT ** BLOCK_LEVELS nodes is one row, about 50 KB of digests for each level.
BLOCK_LEVELS = 6
BLOCK_NODES = FANOUT**BLOCK_LEVELS
# Hexadecimal digits of a SHA-256 digest.
WIDTH = 64

PROOF = "array<struct<left:binary,right:binary>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row as lower-case hexadecimal digits.

    Each field is written as the number of its UTF-8 bytes, a colon and its value,
    or as ``-`` for null, so no two different rows are written alike.
    """
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place within ``key`` in the given order, and ``size``, the rows of that key.

    Rows are dealt by ranges of key and order, so a key of any size spreads over
    many tasks; the places follow from the row counts of the ranges.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal rows are told apart by where they were read, so that they spread too.
    told = rows.withColumn("copy", F.monotonically_increasing_id())
    by = [F.col(c).asc_nulls_first() for c in ("key", *order, "copy")]
    stored = cut(
        told.repartitionByRange(parts, *by)
        .sortWithinPartitions(*by)
        .drop("copy")
        .withColumns({"part": F.spark_partition_id(), "row_at": F.monotonically_increasing_id()})
    )
    ranges = stored.groupBy("part", "key").agg(F.min("row_at").alias("first"), F.count("*").alias("n"))
    key = Window.partitionBy("key")
    before = F.coalesce(F.sum("n").over(key.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = ranges.select("part", "key", (before - F.col("first")).alias("shift"), F.sum("n").over(key).alias("size"))
    return stored.join(offsets, ["part", "key"]).withColumn("at", F.col("row_at") + F.col("shift")).drop("part", "row_at", "shift")


def _parents(level: Column) -> Column:
    """The next level of a level, both one string of digests: every ``FANOUT`` digests become theirs."""
    run = FANOUT * WIDTH
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ``nodes`` (``key, size, at, digest, row``): ``key, block, size, rows, levels``.

    ``levels`` holds the digests of each level as one string, from the block's
    own nodes up to the single node that stands for it. A block that shares its
    key with others climbs all levels of a full one, whatever its length.
    """
    grouped = (
        nodes.groupBy("key", F.floor(F.col("at") / BLOCK_NODES).alias("block"))
        .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
        .withColumn("lowest", F.array_join("nodes.digest", "").cast("binary"))
    )
    climbs = F.sequence(F.lit(0), F.lit(BLOCK_LEVELS))

    def climb(levels: Column, step: Column) -> Column:
        last = F.element_at(levels, -1)
        done = (step == 0) | ((F.col("size") <= BLOCK_NODES) & (F.octet_length(last) == WIDTH))
        return F.when(done, levels).otherwise(F.concat(levels, F.array(_parents(last))))

    levels = F.aggregate(climbs, F.array("lowest"), climb)
    return grouped.select("key", "block", "size", F.col("nodes.row").alias("rows"), levels.alias("levels"))


def _siblings(levels: Column, at: Column) -> Column:
    """For each level below the top, the digests to the left and right of node ``at`` or its ancestor in their run."""

    def beside(level: Column, height: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(FANOUT), height)).cast("int")
        within = F.pmod(node, F.lit(FANOUT))
        return F.struct(
            F.substring(level, (node - within) * WIDTH + 1, within * WIDTH).alias("left"),
            F.substring(level, (node + 1) * WIDTH + 1, (FANOUT - 1 - within) * WIDTH).alias("right"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


class _Trees:
    """One tree for each ``key`` of ranked nodes, held as tiers of blocks: the tops of a tier's blocks are the next tier's nodes."""

    def __init__(self, nodes: DataFrame):
        self.tiers = []
        while True:
            blocks = cut(_blocks(nodes))
            self.tiers.append(blocks)
            parted = blocks.where(F.col("size") > BLOCK_NODES)
            if parted.isEmpty():
                break
            size = F.ceil(F.col("size") / BLOCK_NODES)
            nodes = parted.select(
                "key", size.alias("size"), F.col("block").alias("at"), _top().alias("digest"), F.struct("block").alias("row")
            )

    def roots(self) -> DataFrame:
        """``key, digest`` of each tree, with the ``tier`` at which it ends."""
        ends = [t.where(F.col("size") <= BLOCK_NODES).select("key", _top().alias("digest"), F.lit(i).alias("tier")) for i, t in enumerate(self.tiers)]
        return _union(ends)

    def proofs(self, above: DataFrame) -> DataFrame:
        """The rows of all nodes with their ``proof`` and ``known``.

        ``above`` has ``key, tier, proof, known`` of every tree: the part of the
        proof from its root upwards. It is handed down from tier to tier, so each
        join meets one row for each block and no key is hot.
        """
        handed = None
        for i in reversed(range(len(self.tiers))):
            ends = above.where(F.col("tier") == i).select("key", F.lit(0).cast("long").alias("block"), "proof", "known")
            reach = ends if handed is None else ends.unionByName(handed)
            nodes = (
                self.tiers[i]
                .join(reach, ["key", "block"])
                .select("key", "levels", "proof", "known", F.posexplode("rows").alias("at", "row"))
                .select("key", "row", F.concat(_siblings(F.col("levels"), F.col("at")), "proof").alias("proof"), "known")
            )
            handed = nodes.select("key", "row.block", "proof", "known") if i else nodes.select("row", "proof", "known")
        return handed


def _top() -> Column:
    return F.element_at("levels", -1).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with their ``proof``, the ``subroot`` of their group and the ``root`` of the whole dataset.

    ``leaf`` holds each row's digest. The leaves of a group stand in ascending
    ``order``; every three consecutive nodes are hashed into one, the last run
    of a level being shorter, until one is left. The subroots, in the byte order
    of their groups, are hashed into the root likewise. ``proof`` lists for
    each level up to the root the digests left and right of the row's own.

    A null group is a group of its own and comes first, as does a null
    ``order``; rows that agree in it follow their leaf, and equal rows each have
    a place. Existing columns of the three new names are replaced; others stay.
    No rows give no rows. What travels through the cluster are digests and the
    given columns, so pass the columns needed afterwards, not the texts.
    """
    rows = rows.drop("proof", "subroot", "root")
    name = F.col(group).cast("string")
    leaves = rows.select(
        # Sorts like the group, with null first, and is itself never null.
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("key"),
        F.col(order).alias("place"),
        F.col(leaf).alias("digest"),
        F.struct(*rows.columns).alias("row"),
    )
    groups = _Trees(_ranked(leaves, "place", "digest").select("key", "size", "at", "digest", "row"))
    subroots = groups.roots().select(F.lit("").alias("key"), F.col("key").alias("place"), "digest", F.struct("key", "tier", "digest").alias("row"))
    dataset = _Trees(_ranked(subroots, "place").select("key", "size", "at", "digest", "row"))
    whole = dataset.roots().select("key", "tier", F.expr(f"cast(array() as {PROOF})").alias("proof"), F.col("digest").alias("known"))
    above = dataset.proofs(whole).select(
        "row.key", "row.tier", "proof", F.struct(F.col("row.digest").alias("subroot"), F.col("known").alias("root")).alias("known")
    )
    return groups.proofs(above).select("row.*", "proof", "known.subroot", "known.root")


def fold(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to; only the leaf that was proven leads to the dataset's own."""
    return F.aggregate(proof, F.col(leaf), lambda digest, level: F.sha2(F.concat(level["left"], digest.cast("binary"), level["right"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all digests of a proof in order, to compare proofs by."""
    return F.sha2(F.aggregate(proof, F.lit(b""), lambda all, level: F.concat(all, level["left"], level["right"])), 256)
