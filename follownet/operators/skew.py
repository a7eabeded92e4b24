"""Skew-safe pairing of rows that share a key.

Pairing every two neighbours of a user produces d*(d-1)/2 rows for a user
with d neighbours; for a bulk-follow account that is most of the output and,
in a plain self-join, all of it would come from one task.  The grid join
below splits such a group into g x g blocks (g grows with d), replicates each
row g times on either side and lets each task produce one block of pairs, so
no task makes more than about ``target_pairs`` rows.  Ordinary groups get
g = 1 and are joined exactly as a plain equi-join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TARGET_PAIRS = 4_000_000
BROADCAST_KEYS = 500_000


def grid_join(left: DataFrame, right: DataFrame, key: str, left_item: list[str], right_item: list[str],
              target_pairs: int = DEFAULT_TARGET_PAIRS) -> DataFrame:
    """Equi-join of two tables on ``key``, where one value may have very many rows on both sides.

    A key with l and r matching rows makes l * r pairs.  Where that is more than
    ``target_pairs``, its pairs are laid out as a grid: each side is cut into
    blocks by a hash of its item columns, and a cell joins one block of either
    side, so no task makes more than about ``target_pairs`` rows from one key.
    Other keys have a single cell, as in a plain join.  Every matching pair of
    rows comes out once, with ``key`` and the remaining columns of both sides.
    """
    side = max(1, math.isqrt(max(1, target_pairs)))
    l_sizes = left.groupBy(key).agg(F.count(F.lit(1)).alias("n_left")).where(F.col("n_left") > 0)
    r_sizes = right.groupBy(key).agg(F.count(F.lit(1)).alias("n_right"))
    crowded = (l_sizes.join(r_sizes, key).where(F.col("n_left") * F.col("n_right").cast("double") > target_pairs)
               .select(F.col(key).alias("crowd"), F.ceil(F.col("n_left") / side).cast("int").alias("rows"),
                       F.ceil(F.col("n_right") / side).cast("int").alias("cols"))).checkpoint()
    # Only keys with more than target_pairs pairs are listed; a longer list is joined by shuffle.
    crowds = F.broadcast(crowded) if crowded.count() <= BROADCAST_KEYS else crowded

    def placed(side_rows: DataFrame, item: list[str], own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*item), F.coalesce(own, F.lit(1))).cast("int")
        return (side_rows.join(crowds, F.col(key) == F.col("crowd"), "left")
                .select(*side_rows.columns, block.alias(f"{own}_at"),
                        F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias(f"{other}_at")))

    both = placed(left, left_item, "rows", "cols").join(placed(right, right_item, "cols", "rows").hint("merge"),
                                                       [key, "rows_at", "cols_at"])
    return both.drop("rows_at", "cols_at")


def grid_self_join(rows: DataFrame, key: str, item: str, condition: Column,
                   target_pairs: int = DEFAULT_TARGET_PAIRS) -> DataFrame:
    """Join ``rows`` with itself on ``key``, split by a grid for large groups.

    ``condition`` is the residual filter over the two sides, whose columns
    are those of ``rows`` prefixed by ``l_`` and ``r_`` (for example
    ``F.col("l_v") < F.col("r_v")``).  ``item`` names the column that places
    a row in the grid; it should be close to unique within a group.  Every
    matching pair of rows appears exactly once in the output, which holds
    the ``l_*`` and ``r_*`` columns.
    """
    side = max(1, int(math.isqrt(max(1, target_pairs))))
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    cells = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(side))).cast("int")
    sized = rows.join(sizes.select(key, cells.alias("_g")), key)
    block = F.pmod(F.xxhash64(F.col(item)), F.col("_g").cast("long")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_g") - 1))

    cols = [c for c in rows.columns]
    left = sized.select(*[F.col(c).alias(f"l_{c}") for c in cols],
                        block.alias("_i"), others.alias("_j"))
    right = sized.select(*[F.col(c).alias(f"r_{c}") for c in cols],
                         others.alias("_i"), block.alias("_j"))
    on = ((F.col(f"l_{key}") == F.col(f"r_{key}"))
          & (F.col("l__i") == F.col("r__i")) & (F.col("l__j") == F.col("r__j")))
    left = left.withColumnRenamed("_i", "l__i").withColumnRenamed("_j", "l__j")
    right = right.withColumnRenamed("_i", "r__i").withColumnRenamed("_j", "r__j")
    joined = left.join(right, on & condition)
    return joined.select(*[f"l_{c}" for c in cols], *[f"r_{c}" for c in cols])
