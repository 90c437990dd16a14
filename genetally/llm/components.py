"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genetally.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id that it can reach: ``(id, component)``.

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't matter. Each
    round hooks every id and its neighbours to the smallest one in sight, so chains
    shrink to stars in a number of rounds that grows with the logarithm of their length.
    Ids that are only linked to themselves are left out.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    while True:
        # Larger neighbours of an id move to the smallest neighbour of that id.
        both = stars.union(stars.select(F.col("low").alias("id"), F.col("id").alias("low")))
        lowest = both.groupBy("id").agg(F.min("low").alias("m")).select("id", F.least("id", "m").alias("m"))
        moved = (both.join(lowest, "id").where("low > id").select(F.col("low").alias("id"), F.col("m").alias("low"))
                 .where("id <> low").distinct())
        # Then an id and its smaller neighbours move to the smallest of those.
        least = moved.groupBy("id").agg(F.min("low").alias("m"))
        after = (moved.join(least, "id").select(F.explode(F.array(F.struct("id", F.col("m").alias("low")),
                                                                  F.struct(F.col("low").alias("id"), F.col("m").alias("low")))).alias("x"))
                 .select("x.*").where("id <> low").distinct())
        after = stored(after, "links")
        changed = after.exceptAll(stars).limit(1).count() or after.count() != stars.count()
        stars = after
        if not changed:
            return stars.select("id", F.col("low").alias("component"))
