"""Groups of items that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from genetally.session import stored


def linked_groups(members: DataFrame) -> DataFrame:
    """Give every item the smallest item that it is linked to: ``(item, group)``.

    Items of ``members`` with the same ``bundle`` are linked. In each round an item takes the
    smallest label in its bundles, and then the label of the item so named, which shortens
    long chains; it ends when no label changes.
    """
    members = stored(members.select("bundle", "item").distinct(), "links")
    labels = members.select("item", F.col("item").alias("group")).distinct()
    while True:
        least = members.join(labels, "item").groupBy("bundle").agg(F.min("group").alias("group"))
        hooked = members.join(least, "bundle").groupBy("item").agg(F.min("group").alias("near"))
        ahead = hooked.select(F.col("item").alias("near"), F.col("near").alias("far"))
        after = stored(hooked.join(ahead, "near").join(labels.withColumnRenamed("group", "before"), "item")
                       .select("item", F.col("far").alias("group"), "before"), "labels")
        labels = after.drop("before")
        if after.where("group <> before").isEmpty():
            return labels
