"""Mix sources to target weights with pivotal dependent rounding.

A source's target asks for a fractional number of copies of each document.  The
whole part is taken as it is.  The fractions are rounded in pairs: mass moves
at random from one document to the other until one of them is 0 or 1, and the
other goes on to the next pair.  Expected copies stay exact.

Documents that are a large part of their source come first, from the largest down.
The words that such a pair gains or loses, because its documents differ in size, are
moved to the copies of all smaller documents.  The others are paired by similar size,
so a source's total stays close to its target.  Groups of some hundred documents are
rounded side by side; the one that each group leaves undecided goes up a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.llm.tables import read_documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP = 256
LARGE_PART = 1000  # a document with more than this fraction of its source's words is large, so a source has fewer
SEED = 20_240_601


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source, its size and target: ``(source, source_size, target)``.

    Sources take the weights in turn, in code point order with null last, and
    share the whole size.  A target stops at ``most_copies`` times the source's
    size, and the excess is shared again by weight.  So every target is the
    smaller of its cap and a common level times its weight; with sources in the
    order in which they reach their caps, running sums give that level.  The
    windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    cap = (most_copies * F.col("source_size")).cast("double")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighted.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least(cap, F.coalesce(F.col("common") * F.col("weight"), cap)).alias("target"))


def _uniform(*of: Column) -> Column:
    """A reproducible draw from [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *of), 11) / F.lit(float(1 << 53))


def _round_group(units: Column) -> Column:
    """Pivotal rounding along an array of ``(size, tie, unit, p)``: who is taken, and who is left undecided."""
    start = F.struct(F.array().cast("array<long>").alias("taken"), F.lit(0).cast("long").alias("size"),
                     F.lit(None).cast("long").alias("unit"), F.lit(0.0).alias("p"))

    def pair(a: Column, b: Column) -> Column:
        total = a["p"] + b["p"]
        draw = _uniform(a["unit"], b["unit"])
        full = total >= 1
        a_first = F.when(full, draw < (1 - b["p"]) / (2 - total)).otherwise(draw * total < a["p"])
        # Below 1 the first keeps all mass; from 1 on the first is taken and the other keeps the rest.
        goes_on_a = F.when(full, ~a_first).otherwise(a_first)
        winner = F.when(a_first, a["unit"]).otherwise(b["unit"])
        return F.struct(
            F.when(full, F.concat(a["taken"], F.array(winner))).otherwise(a["taken"]).alias("taken"),
            F.when(goes_on_a, a["size"]).otherwise(b["size"]).alias("size"),
            F.when(goes_on_a, a["unit"]).otherwise(b["unit"]).alias("unit"),
            F.when(full, total - 1).otherwise(total).alias("p"))

    return F.aggregate(units, start, pair)


def round_copies(units: DataFrame) -> DataFrame:
    """Choose the units that get one copy more: ``(source, unit)`` rows.

    ``units`` has ``source, unit, size, p`` with 0 <= p < 1.  A source of any
    size is spread over groups of about ``GROUP`` units of similar size.
    """
    kind = F.floor(4 * F.log2(F.col("size") + 1.0)).cast("int")
    classed = units.where("p > 0").withColumn("kind", kind)
    counts = classed.groupBy(F.col("source").alias("s"), F.col("kind").alias("k")).agg(
        F.ceil(F.count("*") / GROUP).alias("slots"))
    most = counts.agg(F.max("slots")).first()[0] or 0
    left = (classed.join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("kind") == F.col("k")))
            .withColumn("slot", F.pmod(F.xxhash64("unit"), "slots")).drop("s", "k", "slots"))
    taken = []
    while True:
        keys = ["source", "kind", "slot"] if most else ["source"]
        grouped = left.groupBy(*keys).agg(F.sort_array(F.collect_list(
            F.struct("size", F.xxhash64("unit").alias("tie"), "unit", "p")), asc=False).alias("units"))
        rounded = stored(grouped.select(*keys, _round_group(F.col("units")).alias("r")), "source-mix")
        taken.append(rounded.select("source", F.explode("r.taken").alias("unit")))
        left = rounded.select(*keys, "r.size", "r.unit", "r.p").where("p > 0")
        if not most:
            break
        most = 0 if most == 1 else -(-most // GROUP)
        if most:
            left = left.withColumn("slot", F.floor(F.col("slot") / GROUP))
    taken.append(left.where(_uniform(F.col("unit")) < F.col("p")).select("source", "unit"))
    chosen = taken[0]
    for more in taken[1:]:
        chosen = chosen.unionByName(more)
    return chosen


def round_large(units: DataFrame) -> DataFrame:
    """Round the large documents of each source: ``(s, rest_rate, copies)``.

    ``units`` has ``source, source_size, unit, size, rate``, where ``rate`` is the
    copies that the target asks for.  ``copies`` lists ``(unit, copies)`` of the large
    documents, and ``rest_rate`` is what then remains for each of the others.
    """
    nobody = F.struct(F.lit(None).cast("long").alias("unit"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("whole"))
    start = F.struct(F.array().cast("array<struct<unit:long,copies:long>>").alias("copies"), F.first("rate").alias("rate"),
                     F.first("source_size").alias("left"), nobody.alias("open"), F.lit(0.0).alias("p"))

    def shifted(rate: Column, words: Column, left: Column) -> Column:
        """The rate of the smaller documents after ``words`` more were taken from the larger ones."""
        return F.when(left > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(MOST_COPIES)), rate - words / left))).otherwise(rate)

    def settled(copies: Column, unit: Column, more: Column) -> Column:
        return F.array_append(copies, F.struct(unit["unit"].alias("unit"), (unit["whole"] + more.cast("long")).alias("copies")))

    def pair(done: Column, unit: Column) -> Column:
        rate, left, a, p = done["rate"], done["left"] - unit["size"], done["open"], done["p"]
        b, q = F.struct(unit["unit"].alias("unit"), unit["size"].alias("size"), F.floor(rate).alias("whole")), rate - F.floor(rate)
        total, full = p + q, p + q >= 1
        draw = _uniform(F.coalesce(a["unit"], F.lit(0)), b["unit"])
        a_wins = F.when(full, draw * (2 - total) < 1 - q).otherwise(draw * total < p)
        a_ends = a_wins == full
        ends, goes_on, rest = F.when(a_ends, a).otherwise(b), F.when(a_ends, b).otherwise(a), F.when(full, total - 1).otherwise(total)
        words = full.cast("long") * ends["size"] + rest * goes_on["size"] - p * a["size"] - q * b["size"]
        return F.struct(settled(done["copies"], ends, full).alias("copies"), shifted(rate, words, left).alias("rate"),
                        left.alias("left"), goes_on.alias("open"), rest.alias("p"))

    def finish(done: Column) -> Column:
        last = done["open"]
        more = _uniform(last["unit"]) < done["p"]
        return F.struct(F.filter(settled(done["copies"], last, more), lambda c: c["unit"].isNotNull()).alias("copies"),
                        shifted(done["rate"], last["size"] * (more.cast("long") - done["p"]), done["left"]).alias("rate"))

    largest_first = F.sort_array(F.collect_list(F.struct("size", F.xxhash64("unit").alias("tie"), "unit")), asc=False)
    return (units.where(F.col("size") * LARGE_PART > F.col("source_size")).groupBy(F.col("source").alias("s"))
            .agg(F.aggregate(largest_first, start, pair, finish).alias("r")).select("s", F.col("r.rate").alias("rest_rate"), "r.copies"))


def mix_sources(sizes: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``(doc_id, source, size)``.

    Rows of one source that share a ``doc_id``, or have none, are one unit and
    get the same number of copies.  Null sources form a source of their own.
    Texts without words have size 0.  An empty table gives an empty result.  Only a
    source where one document outweighs the smaller ones together can miss its target clearly.
    """
    targets = source_targets(sizes)
    rated = (sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("source_size"))).otherwise(0.0)))
    units = (rated.groupBy("source", F.coalesce("doc_id", F.lit(-1)).alias("unit"))
             .agg(F.sum("size").alias("size"), F.first("rate").alias("rate"), F.first("source_size").alias("source_size")))
    large = stored(round_large(units), "source-mix")
    rest = large.select(F.col("s").alias("r"), "rest_rate")
    small = (units.where(F.col("size") * LARGE_PART <= F.col("source_size"))
             .join(rest, F.col("source").eqNullSafe(F.col("r")), "left").withColumn("rate", F.coalesce("rest_rate", "rate"))
             .select("source", "unit", "size", (F.col("rate") - F.floor("rate")).alias("p")))
    decided = (large.select("s", F.explode("copies").alias("c")).select("s", "c.unit", F.col("c.copies").alias("whole"), F.lit(0).alias("extra"))
               .unionByName(round_copies(small).select(F.col("source").alias("s"), "unit", F.lit(None).cast("long").alias("whole"), F.lit(1).alias("extra"))))
    return (rated.join(rest, F.col("source").eqNullSafe(F.col("r")), "left")
            .join(decided, F.col("source").eqNullSafe(F.col("s")) & (F.coalesce("doc_id", F.lit(-1)) == F.col("unit")), "left")
            .withColumn("copies", F.coalesce("whole", F.floor(F.coalesce("rest_rate", "rate")) + F.coalesce("extra", F.lit(0))))
            .drop("s", "r", "unit", "extra", "whole", "rate", "rest_rate"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every stored document the mix takes, repeats counted."""
    sizes = read_documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(stored(sizes, "source-mix")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
