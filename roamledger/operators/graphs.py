"""Iterative graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from roamledger.scaling import skew_join
from roamledger.session import materialized


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the tree ``root`` and the depth in ``steps`` for each ``node`` that has a ``parent``.

    Uses pointer jumping: each iteration follows the current ancestor's pointer, doubling the distance covered.
    ``edges`` is read twice.
    """
    paths = edges.selectExpr("node", "parent AS root", "1 AS steps", "false AS arrived")
    while True:
        next_hops = paths.selectExpr(
            "node AS root",
            "root AS next_root",
            "steps AS next_steps",
            "arrived AS next_arrived",
        )
        extended_paths = skew_join(paths, next_hops, ["root"]).selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "steps + coalesce(next_steps, 0) AS steps",
            "coalesce(next_arrived, true) AS arrived",
        )
        paths = materialized(extended_paths)
        if paths.filter("NOT arrived").isEmpty():
            return paths.drop("arrived")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("one != other").selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    return materialized(oriented.distinct())


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``one``, ``other``) edges with the smallest node in its component as ``root``.

    Root nodes are omitted from the output. Each iteration attaches nodes to their smallest neighbour and
    contracts the resulting trees to their roots; two iterations at least halve the nodes that still have edges.
    """
    edges = _normalize_edges(edges)
    merges = edges.selectExpr("one AS node", "other AS parent").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        roots = find_roots(parents).drop("steps")
        merges = merges.union(roots)
        for endpoint in ("one", "other"):
            edges_with_roots = skew_join(
                edges, roots.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges_with_roots.withColumn(
                endpoint, coalesce("root", endpoint)
            ).drop("root")
        edges = _normalize_edges(edges)
    return find_roots(merges).drop("steps")
