"""Mix sources to target word counts by entropy balancing.

Every document gets a rate: how often it should appear in the mix.  Among all rates that give each
source its target number of words, entropy balancing picks the ones closest (in relative entropy)
to taking each document once.  The solution is an exponential tilt, ``rate = exp(lambda * z)`` with
``z`` the document's size relative to its source's mean, capped at the largest allowed number of
copies.  One ``lambda`` per source solves the convex dual; all sources are solved together by
Newton steps, each of which is one aggregation over a histogram of document sizes.

Rates become whole copies by carrying the rounding error from document to document, largest first,
inside small groups of each source, so no task ever sees a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshwork.llm.text import word_count
from meshwork.operators.storage import materialize
from meshwork.runtime import fresh_dir

# Documents of one rounding group, on average.
GROUP_ROWS = 512


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """Target words per source: ``budget`` times all words, shared by weight.

    ``sizes`` has ``source_key`` and ``source_size``.  Sources take ``weights`` in key order,
    repeating.  No target exceeds ``most`` times its source's size; the excess is shared again by
    weight.  That fixed point is a common water level: sources are sorted by the level at which
    they fill up, and the level is read off running sums (one row per source).
    """
    order = Window.orderBy("source_key")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1
    )
    weighted = sizes.withColumn("weight", weight).withColumn("full", F.lit(float(most)) * F.col("source_size"))
    whole = Window.partitionBy()
    by_level = Window.orderBy(F.col("full") / F.col("weight"), "source_key")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighted.withColumn(
        "level",
        (F.lit(float(budget)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)),
    )
    # The first source whose own filling point lies above the running level fixes the level.
    point = F.col("full") / F.col("weight")
    fixed = F.min(F.when(point >= F.col("level"), F.struct(point, "source_key", "level"))).over(whole)
    return levels.withColumn("fixed", fixed["level"]).select(
        "source_key",
        "source_size",
        F.least("full", F.coalesce(F.col("fixed") * F.col("weight"), F.col("full"))).alias("target"),
    )


def _rate(tilt: Column, z: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(tilt * z, F.lit(50.0))))


def solve_tilts(histogram: DataFrame, targets: DataFrame, most: float, workdir: str) -> DataFrame:
    """Per source the tilt that meets its target (``source_key``, ``mean``, ``tilt``, ``target``,
    ``source_size``, ``documents``).

    Newton steps on the dual, kept inside a bracket that is known to hold the root.  A source
    whose target is all it can give has no finite root; the upper end of its bracket takes every
    document the most times.
    """
    sized = histogram.filter("size > 0")
    stats = sized.groupBy("source_key").agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.min("size").alias("smallest")
    )
    documents = histogram.groupBy("source_key").agg(F.sum("n").alias("documents"))
    least_z = F.col("smallest") / F.col("mean")
    # NULL for a source without words, which has nothing to solve.
    share = F.try_divide("target", "source_size")
    state = (
        targets.join(stats, "source_key", "left")
        .join(documents, "source_key", "left")
        .withColumn("low", F.least(F.lit(0.0), F.log(share) / least_z))
        .withColumn("high", F.lit(math.log(most)) / least_z + 1)
        .withColumn("tilt", F.when(share >= most * (1 - 1e-12), F.col("high")).otherwise(F.lit(0.0)))
        .withColumn("open", F.coalesce(share < most * (1 - 1e-12), F.lit(False)))
        .drop("smallest")
    )
    state = materialize(state, f"{workdir}/tilts-0")
    step = 0
    while state.filter("open").count():
        step += 1
        z = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), z, most)
        words = F.col("size") * F.col("n")
        moments = (
            sized.join(state.filter("open").select("source_key", "mean", "tilt"), "source_key")
            .groupBy("source_key")
            .agg(
                F.sum(words * rate).alias("taken"),
                F.sum(F.when(rate < most, words * z * rate).otherwise(0.0)).alias("slope"),
            )
        )
        over = F.col("taken") > F.col("target")
        low = F.when(F.col("open") & ~over, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("open") & over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + (F.col("target") - F.col("taken")) / F.col("slope")
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        near = F.abs(F.col("taken") - F.col("target")) <= 1e-6 * F.col("target") + 1e-3
        narrow = F.col("high") - F.col("low") <= 1e-12 * (1 + F.abs("tilt"))
        moved = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = (
            state.join(moments, "source_key", "left")
            .withColumn("low", low)
            .withColumn("high", high)
            .withColumn("open", F.col("open") & ~(near | narrow))
            .withColumn("tilt", F.when(F.col("open"), moved).otherwise(F.col("tilt")))
            .drop("taken", "slope")
        )
        state = materialize(state, f"{workdir}/tilts-{step}")
    return state


def _round_group(members: Column, most: int) -> Column:
    """Copies of each member of a group (``size`` descending), carrying the missing words on."""
    nothing = F.struct(
        F.lit(0.0).alias("owed"),
        F.array().cast("array<struct<doc_id:bigint,copies:int>>").alias("done"),
    )

    def add(state: Column, row: Column) -> Column:
        due = state["owed"] + row["rate"] * row["size"]
        copies = F.greatest(
            F.lit(0), F.least(F.lit(most), F.when(row["size"] > 0, F.round(due / row["size"])).otherwise(1))
        ).cast("int")
        return F.struct(
            (due - copies * row["size"]).alias("owed"),
            F.concat(
                state["done"], F.array(F.struct(row["doc_id"].alias("doc_id"), copies.alias("copies")))
            ).alias("done"),
        )

    return F.aggregate(members, nothing, add, lambda state: state["done"])


def mix_sources(
    documents: DataFrame, weights: list[float], budget: float = 1.5, most: int = 2
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns one
    row per ``doc_id``: ``size`` (words), ``source_size``, ``target`` (of its source), ``rate`` and
    ``copies`` (0 to ``most``).  A NULL source is a source of its own, last in order; a NULL text
    has size 0 and is taken once.  Rows repeating a ``doc_id`` count as one document.
    """
    spark = documents.sparkSession
    workdir = fresh_dir(spark, "mixing")
    key = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    sized = materialize(
        documents.select("doc_id", key.alias("source_key"), word_count(F.col("text")).alias("size"))
        .groupBy("doc_id")
        .agg(F.min(F.struct("source_key", "size")).alias("d"))
        .select("doc_id", "d.source_key", "d.size"),
        f"{workdir}/sizes",
    )
    histogram = materialize(
        sized.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n")), f"{workdir}/histogram"
    )
    sizes = histogram.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    tilts = solve_tilts(histogram, source_targets(sizes, weights, budget, most), most, workdir)
    groups = F.greatest(F.lit(1), F.ceil(F.col("documents") / GROUP_ROWS))
    rated = sized.join(tilts.drop("low", "high", "open"), "source_key").withColumn(
        "rate", F.coalesce(_rate(F.col("tilt"), F.col("size") / F.col("mean"), most), F.lit(1.0))
    ).withColumn("part", F.pmod(F.xxhash64("doc_id"), groups))
    member = F.struct((-F.col("size")).alias("rank"), "doc_id", "size", "rate")
    grouped = rated.groupBy("source_key", "part").agg(
        F.array_sort(F.collect_list(member)).alias("members"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
    )
    copies = F.explode(F.arrays_zip("members", _round_group(F.col("members"), most).alias("done")))
    return grouped.select("source_size", "target", copies.alias("m")).select(
        "m.members.doc_id", "m.members.size", "source_size", "target", "m.members.rate", "m.done.copies"
    )
