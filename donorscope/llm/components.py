"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.llm.tables import written


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them and the node itself.

    ``links`` has a > b. With ``only_smaller`` a node looks at smaller neighbours only, and is relinked itself;
    else it looks at all and relinks the larger ones.
    """
    if only_smaller:
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(smallest, "a")
        moved = joined.where("b > m").selectExpr("b AS a", "m AS b")
        return moved.unionByName(smallest.selectExpr("a", "m AS b")).distinct()
    both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
    return both.where("b > a").join(smallest, "a").selectExpr("b AS a", "m AS b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked node, the component being its smallest node.

    ``links`` has long columns a and b. Neighbours are moved to ever smaller nodes until each component is a
    star around its smallest one, which takes a number of rounds that grows with the logarithm of its size.
    """
    links = written(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    while True:
        links = written(_to_smallest(_to_smallest(links, only_smaller=False), only_smaller=True), "links")
        # A star has no node that is both a centre and a member, and no member with two centres.
        centres = links.selectExpr("b AS id").distinct()
        members = links.selectExpr("a AS id", "b AS component")
        if (members.join(centres, "id", "left_semi").isEmpty()
                and members.groupBy("id").count().where("count > 1").isEmpty()):
            return members.unionByName(centres.selectExpr("id", "id AS component"))
