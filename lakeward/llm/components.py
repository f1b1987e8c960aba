"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Each linked node with its component: the smallest node it reaches.

    ``links`` has the columns a and b. Labels spread to neighbours and then jump to their own
    label's label, so long chains take few rounds. Every round is a table of its own.
    """
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        spread = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("label").alias("further"))
        moved = materialize(spread.join(jump, "new").select("node", "label", F.least("new", "further").alias("new")), "labels")
        done = moved.where("label != new").isEmpty()
        labels = moved.select("node", F.col("new").alias("label"))
        if done:
            return labels
