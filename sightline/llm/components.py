"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (columns ``a`` and ``b``).

    Returns ``id`` and ``component`` for ids that occur in a link to another
    id. Each round, an id and the component it belongs to both take the
    smallest component among the id's neighbours, and then every id takes its
    component's component, so the rounds grow with the logarithm of the
    longest chain. Every round is a stored table of one small row per id.
    """
    links = links.where("a <> b").select("a", "b")
    links = stored(links.union(links.select("b", "a")).distinct())
    labels = stored(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).select("id", F.least("id", "component").alias("component")))
    while True:
        near = links.join(labels, links.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        offers = labels.join(near, labels.id == near.a).select(
            F.explode(F.array(
                F.struct("id", F.least("component", "near").alias("component")),
                F.struct(F.col("component").alias("id"), F.least("component", "near").alias("component")),
            )).alias("offer")
        )
        hooked = offers.groupBy("offer.id").agg(F.min("offer.component").alias("component"))
        parents = hooked.select(F.col("id").alias("parent"), F.col("component").alias("above"))
        after = stored(hooked.join(parents, hooked.component == parents.parent).select("id", F.col("above").alias("component")))
        changed = after.join(labels, ["id"]).where(after.component != labels.component).limit(1).count()
        labels = after
        if not changed:
            return labels
