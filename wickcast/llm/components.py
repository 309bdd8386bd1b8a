"""Connected components: in-memory for small graphs, distributed for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickcast.session import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each ``left``/``right`` node pair in place (union-find).

    On entry and on return, ``roots[i]`` is the smallest node connected to ``i``.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    Each edge links a ``node`` to a smaller ``parent``. Root nodes get no output row. Large-star and
    small-star steps alternate (Kiveris et al., 2014) until every component is a star, which takes a
    logarithmic number of iterations. The children of a high-degree node are never grouped: they
    only go through a plain join, where adaptive query execution handles the skew.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while True:
        grandparents = materialize(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        reparented = edges.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(above, parent) AS parent", "above IS NOT NULL AS lifted"
        )
        edges = materialize(
            reparented.withColumn(
                "least", F.min("parent").over(Window.partitionBy("node"))
            )
            .selectExpr(
                "if(parent = least, node, parent) AS node",
                "least AS parent",
                "lifted OR parent != least AS moved",
            )
            .groupBy("node", "parent")
            .agg(F.bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "parent AS root")
