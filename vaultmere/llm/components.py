"""Connected components of the document graph, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always point from
the larger id (`later`) to the smaller one (`earlier`). Both operations need only a node's minimum
neighbour, which supports map-side partial aggregation, so no task collects a full adjacency list.
They rewire edges without adding any, and only around nodes that are not yet part of a star.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from vaultmere.operators.joins import skew_join
from vaultmere.sources.scratch import materialize, materialize_with_count


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the component's minimum id, omitting that id itself.

    `pairs` has two columns of non-null ids, in either order, and may contain duplicates.
    """
    src, dst = pairs.columns
    edges = pairs.select(greatest(src, dst), least(src, dst)).toDF("later", "earlier")
    edges = materialize(edges.filter("later > earlier"))
    for star_step in cycle([_large_star, _small_star]):
        centers, num_centers = materialize_with_count(_find_star_centers(edges))
        if not num_centers:
            break
        edges = materialize(star_step(edges, centers))
    return edges.distinct().toDF("doc_id", "component_id")


def _find_star_centers(edges: DataFrame) -> DataFrame:
    """Return each `node` with multiple neighbours whose minimum, `least`, is below its own id."""
    adjacency = edges.union(edges.select("earlier", "later")).toDF("node", "neighbour")
    agg_exprs = F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest")
    nodes = adjacency.groupBy("node").agg(*agg_exprs)
    return nodes.filter("least < node AND least < greatest").drop("greatest")


def _large_star(edges: DataFrame, knots: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each star center in `knots` to its minimum neighbour."""
    joined = skew_join(
        edges, knots.withColumnRenamed("node", "earlier"), "earlier", "left"
    )
    return joined.select("later", coalesce("least", "earlier").alias("earlier"))


def _small_star(edges: DataFrame, knots: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of each star center in `knots` to its minimum neighbour."""
    joined = skew_join(edges, knots.withColumnRenamed("node", "later"), "later", "left")
    should_rewire = col("earlier") > col("least")
    later = when(should_rewire, col("earlier")).otherwise(col("later"))
    return joined.select(
        later.alias("later"), coalesce("least", "earlier").alias("earlier")
    )
