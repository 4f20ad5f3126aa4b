"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): node, component.

    In each round every node takes its smallest neighbour as parent, parents are followed to
    the end, and links are drawn between the ends. Only nodes that are smallest among their
    neighbours remain, so the graph shrinks until no link is left. Rounds are stored; a node
    with very many links is summed before the shuffle.
    """
    links = stage.save(links.where("a <> b").distinct(), "links")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
        parents = both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("parent"))
        parents = _followed(parents, stage)
        if labels is None:
            labels = parents.toDF("node", "component")
        else:
            labels = stage.save(
                labels.join(parents.toDF("_node", "_up"), F.col("component") == F.col("_node"), "left")
                .select("node", F.coalesce("_up", "component").alias("component")),
                "labels",
            )
        links = stage.save(
            links.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b")
            .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "links",
        )
    return labels


def _followed(parents: DataFrame, stage: Stage) -> DataFrame:
    """Replace each parent by the end of its line; each pass doubles the steps taken, so a line
    of a thousand nodes needs ten."""
    moved = True
    while moved:
        up = parents.toDF("_node", "_up")
        stepped = stage.save(
            parents.join(up, F.col("parent") == F.col("_node"), "left").select(
                "node", F.coalesce("_up", "parent").alias("parent"), F.coalesce(F.col("_up") < F.col("parent"), F.lit(False)).alias("moved")
            ),
            "parents",
        )
        parents, moved = stepped.select("node", "parent"), not stepped.where("moved").isEmpty()
    return parents
