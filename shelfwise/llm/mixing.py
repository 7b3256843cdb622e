"""Mixing sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import corpus_table, cut

# Documents of one source that follow each other in the mix.
BLOCK_DOCUMENTS = 8
# Weights are resolved to this many slots, after which the schedule repeats.
PERIOD_SLOTS = 1000
# Without given weights a source weighs its number of documents to this power, which lifts small sources.
SMOOTHING = 0.7
# Documents numbered together; a large source is many such parts, so no task holds it whole.
PART_DOCUMENTS = 4_000


def _shares(sizes: DataFrame, weights: dict[str, float] | None) -> DataFrame:
    """Slots of each source in one period (``source, share``): at least one, together ``PERIOD_SLOTS`` or more."""
    weight = F.pow("documents", F.lit(SMOOTHING))
    if weights is not None:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), F.lit(0.0))
    whole = sizes.withColumn("weight", weight)
    total = whole.agg(F.sum("weight").alias("total"))
    return whole.join(F.broadcast(total)).select(
        "source", F.greatest(F.lit(1), F.round(F.col("weight") / F.col("total") * PERIOD_SLOTS)).cast("long").alias("share")
    )


def schedule(shares: DataFrame) -> DataFrame:
    """Which block runs in each slot of one period: ``source, turn, share, release, deadline, slot, period``.

    The k-th block of a source with ``share`` of ``period`` slots is released at
    ``floor(k * period / share)`` and due by ``ceil((k + 1) * period / share)``.
    Every slot takes the released block with the earliest deadline, so after any
    slot each source is less than one block away from its exact share. The
    schedule depends on the weights alone and covers one period, however many documents follow it.
    """
    sources = shares.groupBy().agg(F.array_sort(F.collect_list(F.struct("share", "source"))).alias("s"), F.sum("share").alias("period"))
    # State: blocks placed of each source, and the source chosen for each slot so far.
    chosen = F.expr(
        """aggregate(sequence(0L, period - 1),
          named_struct('done', transform(s, x -> 0L), 'picks', cast(array() as array<int>)),
          (state, t) -> transform(array(array_min(filter(transform(s, (x, i) -> named_struct(
                'deadline', ceil((state.done[i] + 1) * period / x.share),
                'open', state.done[i] < x.share and floor(state.done[i] * period / x.share) <= t, 'i', i)),
              x -> x.open))), best -> named_struct(
                'done', transform(state.done, (n, i) -> if(i = best.i, n + 1L, n)),
                'picks', concat(state.picks, array(best.i))))[0],
          state -> state.picks)"""
    )
    slots = sources.withColumn("picks", chosen).select("s", "period", F.posexplode("picks").alias("slot", "i"))
    taken = slots.select(F.expr("s[i].source").alias("source"), F.expr("s[i].share").alias("share"), "i", "slot", "period")
    turn = F.row_number().over(Window.partitionBy("i").orderBy("slot")) - 1
    return taken.withColumn("turn", turn.cast("long")).select(
        "source",
        "turn",
        "share",
        F.floor(F.col("turn") * F.col("period") / F.col("share")).alias("release"),
        F.ceil((F.col("turn") + 1) * F.col("period") / F.col("share")).alias("deadline"),
        F.col("slot").cast("long"),
        "period",
    )


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``documents`` with ``mix_slot`` and ``mix_order``; in ascending ``mix_order`` every stretch has the target shares.

    ``weights`` maps sources to target weights of any scale; sources it leaves
    out still get the least share. All rows stay, each once: when a source runs
    out, its slots are skipped and the others go on in proportion. Within a
    source, documents follow a hash of their id. A null source is a source of
    its own, weighed under the name ``''``. Existing columns of the two names are replaced;
    no rows give no rows.
    """
    kept = documents.drop("mix_slot", "mix_order")
    # The row travels as one column, so its own names never meet those used here.
    rows = kept.select("source", "doc_id", F.struct(*kept.columns).alias("row"))
    sizes = cut(rows.groupBy("source").agg(F.count("*").alias("documents")))
    plan = cut(schedule(_shares(sizes, weights)))
    # Number each source's documents: first within parts of bounded size, then with the parts' offsets.
    parts = F.greatest(F.lit(1), F.ceil(F.col("documents") / PART_DOCUMENTS)).cast("long")
    known = F.broadcast(sizes.select(F.col("source").alias("_source"), parts.alias("_parts")))
    hashed = F.xxhash64("doc_id")
    dealt = rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_part", F.pmod(hashed, F.col("_parts")))
    counts = dealt.groupBy("_source", "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("_source", "_part").orderBy(hashed, "doc_id"))
    numbered = (
        dealt.withColumn("_row", within - 1)
        .join(offsets, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
        .withColumn("_at", F.col("_before") + F.col("_row"))
        .withColumn("_block", F.floor(F.col("_at") / BLOCK_DOCUMENTS))
    )
    turns = F.broadcast(plan.select(F.col("source").alias("_t"), "turn", "slot", "share", "period"))
    shares = F.broadcast(plan.groupBy(F.col("source").alias("_w")).agg(F.max("share").alias("_share")))
    placed = numbered.join(shares, F.col("_source").eqNullSafe(F.col("_w"))).join(
        turns, F.col("_source").eqNullSafe(F.col("_t")) & (F.pmod("_block", "_share") == F.col("turn"))
    )
    slot = F.floor(F.col("_block") / F.col("_share")) * F.col("period") + F.col("slot")
    return placed.withColumn("mix_slot", slot).select(
        "row.*", "mix_slot", (F.col("mix_slot") * BLOCK_DOCUMENTS + F.pmod("_at", F.lit(BLOCK_DOCUMENTS))).alias("mix_order")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in the training mix of all sources."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "source")
    return mix_sources(documents).select("doc_id", "source", "mix_slot", "mix_order")
