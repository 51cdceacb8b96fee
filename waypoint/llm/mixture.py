"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target size, and each of its documents the same expected
number of copies, ``target / source size``. The whole part is certain; the
fraction is a probability that has to become 0 or 1. Documents are rounded in
pairs: probability moves from one to the other, in a random direction chosen
so that expectations stay the same, until one of them is integral. The move
keeps the pair's expected words, so a source ends within one document of its
target. The document left over from each small group meets others in the next
level of a reduction tree, so no group grows with its source.

Everything is built from DataFrame functions. Random choices are hashes of the
document ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.session import checkpoint_dir

# Documents rounded together in one node of the tree, on average.
FAN_IN = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], percent: int, most: int) -> DataFrame:
    """Targets of ``sizes(source, source_size)``: ``percent`` of all sizes shared by weight.

    Sources take the weights in turn, ordered by code point with null last.
    No target exceeds ``most`` times its source's size; what a source cannot
    take is shared among the others by weight.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
        (F.col("source_size") * most).cast("double").alias("cap"),
        (F.sum("source_size").over(everything) * percent / 100).alias("total"))
    # The common level is the least one at which capped and uncapped shares reach
    # the total. Taking any set of sources as capped gives a level no higher than
    # it, and taking the right one gives it exactly, hence the maximum.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        weighted.withColumn("level", (F.col("total") - full) / rest)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("weight") * F.col("level"), "cap").alias("target"))
    )


def _chance(*parts: Column) -> Column:
    """A number from 0 up to 1, fixed by ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _paired(state: Column, item: Column) -> Column:
    """Round the open document of ``state`` against ``item``; one is decided, the other stays open."""
    a, p, b, q = state.open.size, state.open.chance, item.size, item.chance
    moves = F.struct(F.least(a * (1 - p), b * q).alias("up"), F.least(a * p, b * (1 - q)).alias("down"),
                     _chance(state.open.doc_id, item.doc_id).alias("draw"))

    def keep(old: Column, chance: Column) -> Column:
        return F.struct(old.doc_id.alias("doc_id"), old.size.alias("size"), chance.alias("chance"))

    def after(decided: Column, extra: int, left: Column, chance: Column) -> Column:
        done = F.struct(decided.doc_id.alias("doc_id"), F.lit(extra).alias("extra"))
        return F.struct(keep(left, chance).alias("open"), F.array_append(state.done, done).alias("done"))

    def move(m: Column) -> Column:
        up = m.draw * (m.up + m.down) < m.down
        return (
            F.when(up & (a * (1 - p) <= b * q), after(state.open, 1, item, q - m.up / b))
            .when(up, after(item, 0, state.open, p + m.up / a))
            .when(a * p <= b * (1 - q), after(state.open, 0, item, q + m.down / b))
            .otherwise(after(item, 1, state.open, p - m.down / a))
        )

    return F.transform(F.array(moves), move)[0]


def _rounded(items: DataFrame, largest: int) -> DataFrame:
    """``doc_id, extra``: 0 or 1 for each of ``items(doc_id, source, n, size, chance)``, ``n`` per source."""
    decided = None
    while True:
        groups = F.ceil(F.col("n") / FAN_IN)
        node = items.groupBy("source", groups.alias("n"), F.pmod(F.xxhash64("doc_id", "n"), groups).alias("node")).agg(
            F.array_sort(F.collect_list(F.struct("doc_id", "size", "chance"))).alias("items"))
        start = F.struct(F.col("items")[0].alias("open"), F.expr("cast(array() as array<struct<doc_id: bigint, extra: int>>)").alias("done"))
        state = F.aggregate(F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), start, _paired)
        node = node.select("source", "n", state.alias("state")).checkpoint()
        done = node.select(F.explode("state.done").alias("d")).select("d.doc_id", "d.extra")
        decided = done if decided is None else decided.union(done)
        items = node.select("source", "n", "state.open.doc_id", "state.open.size", "state.open.chance")
        if largest <= FAN_IN:
            last = (_chance(F.col("doc_id"), F.lit("last")) < F.col("chance")).cast("int")
            return decided.union(items.select("doc_id", last.alias("extra")))
        largest = -(-largest // FAN_IN)


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), percent: int = 150, most: int = 2) -> DataFrame:
    """Decide how often each document enters a mixture of ``percent`` of all words.

    Reads ``doc_id`` (unique), ``text`` and ``source``; a document's size is
    its number of words, 0 for a null or blank text. Returns ``doc_id, size,
    source_size, target, copies, taken``: the target of the document's source
    (see ``source_targets``), how often the document enters, and its words
    taken in all. Documents without words never enter.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, percent, most).withColumnRenamed("source", "_source")
    planned = sources.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    planned = planned.withColumn("share", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))).checkpoint()

    per_doc = sized.join(planned.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor("share")
    items = per_doc.where((F.col("size") > 0) & (F.col("share") > whole)).select(
        "doc_id", "source", "n", F.col("size").cast("double").alias("size"), (F.col("share") - whole).alias("chance"))
    extra = _rounded(items, planned.agg(F.max("n")).first()[0] or 0)
    copies = F.when(F.col("size") > 0, whole + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long")
    return per_doc.join(extra, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
