"""Mix sources of documents to target shares of words.

Every row gets a random key from a hash of its id, so the order within a source
is random but the same in every run. Word counts are summed over ranges of the
key, the running totals of those ranges show in which one a source's budget
ends, and only that range is sorted row by row to find the exact place. A
source whose budget exceeds its size is gone through more than once.

A source is never gathered in one task: beyond the range where its budget ends,
only totals per range (at most ``2 ** RANGE_BITS`` a source) are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcast.llm.text import nested
from mixcast.session import cut_lineage

#: Key ranges per source, as a power of two.
RANGE_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null: 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Words wanted of each source, from one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times all words between them. No source gives more than
    ``most`` times its size; what it can't give is divided among the others by
    weight. In order of their limit per weight, a source is full exactly if its
    limit is below its portion of what the sources before it leave.
    """
    by_name, before, all_rows = (
        Window.orderBy(F.col("source").asc_nulls_last()),
        Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1),
        Window.orderBy(F.lit(0)).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = (
        sizes.withColumn("weight", turn.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(all_rows) * F.lit(float(share)))
    )
    none = F.lit(0.0)
    left = F.col("wanted") - F.coalesce(F.sum("limit").over(before), none)
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), none)
    full = limited.withColumn("full", F.col("ratio") * weight_left <= left)
    open_words = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(all_rows)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_rows)
    portion = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * open_words / open_weight)
    return full.select("source", "source_size", portion.alias("target"))


def mix(rows: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with ``doc_id``, ``source`` and ``size``.

    ``taken`` is how many of the row's words the mix takes, repeats counted:
    ``size`` for every whole pass and, for the row where the budget ends, a
    part of it. The parts of a source add up to its target, rounded to a word.
    Rows with equal ids share one place in the order and divide what falls
    there by size. Null sources form one source; null sizes count as 0;
    existing columns with the added names are replaced.
    """
    size = F.coalesce(F.col("size"), F.lit(0))
    place = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    keyed = rows.select("source", size.alias("size"), place.alias("place"))
    keyed = keyed.withColumn("part", F.shiftright("place", 64 - RANGE_BITS))
    parts = cut_lineage(keyed.groupBy("source", "part").agg(F.sum("size").alias("words")))
    goal = targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    goal = cut_lineage(
        goal.withColumn("passes", passes).withColumn("rest", words - F.col("passes") * F.col("source_size"))
    ).withColumnRenamed("source", "of")

    same = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("part")
    ends = (
        parts.withColumn("until", F.sum("words").over(running))
        .join(goal.select("of", "rest"), same)
        .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
        .select("of", F.col("part").alias("last"), (F.col("rest") - F.col("until") + F.col("words")).alias("rest"))
    )
    inside = (
        keyed.join(cut_lineage(ends), same & (F.col("part") == F.col("last")))
        .groupBy("source", "rest", "place")
        .agg(F.sum("size").alias("words"))
        .withColumn("until", F.sum("words").over(Window.partitionBy("source").orderBy("place")))
        .where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("words") <= F.col("rest")))
        .select(
            F.col("source").alias("in"),
            F.col("place").alias("end"),
            ((F.col("rest") - F.col("until") + F.col("words")) / F.col("words")).alias("fraction"),
        )
    )
    cuts = cut_lineage(
        goal.join(inside, F.col("of").eqNullSafe(F.col("in")), "left").select(
            "of", "source_size", "target", "passes", "end", "fraction"
        )
    )
    extra = (
        F.when(F.col("place") < F.col("end"), F.col("size"))
        .when(F.col("place") == F.col("end"), F.round(F.col("size") * F.col("fraction")))
        .otherwise(0)
    )
    added = ("source_size", "target", "taken")
    kept = rows.select(nested(rows, *added), "source", size.alias("size"), place.alias("place"))
    taken = (F.col("passes") * F.col("size") + extra).cast("long").alias("taken")
    return kept.join(cuts, same).select("row.*", "source_size", "target", taken)
