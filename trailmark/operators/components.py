"""Connected components for graphs of any size and diameter, using iterative local contraction.

Each iteration splits the edges into partitions of bounded size and finds the components within
each partition. Nodes that appear in several partitions link those local components, and the links
form a much smaller graph for the next iteration. Each local component's root is its node with the
lowest hash. The hash is reseeded per iteration, so even a worst-case path shrinks by a constant factor.
"""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trailmark.operators import kernels
from trailmark.operators.joins import skew_join
from trailmark.sources.scratch import materialize

EDGES_PER_TASK_SETTING = "spark.trailmark.components.edgesPerTask"
DEFAULT_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the string edge list ``a``, ``b`` to a ``component``, identified by one of its nodes.

    Edges are range-partitioned, so fewer iterations are needed when neighbouring IDs sort close together.
    Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
    """
    spark = edges.sparkSession
    edges_per_task = int(
        spark.conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK))
    )
    edges, edge_count = _materialize_and_count(edges)
    num_partitions = max(
        math.ceil(edge_count / edges_per_task), spark.sparkContext.defaultParallelism
    )
    levels = []
    while True:
        local_labels = _contract_edges(edges, num_partitions, seed=len(levels))
        if num_partitions == 1:
            levels.append(local_labels.withColumnRenamed("root", "component"))
            break
        local_labels = materialize(local_labels)
        min_labels = local_labels.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(min_labels)
        cross_partition_links = skew_join(local_labels, min_labels, ["node"]).filter(
            "root != component"
        )
        edges, edge_count = _materialize_and_count(
            cross_partition_links.selectExpr("component AS a", "root AS b").distinct()
        )
        if edge_count == 0:
            break
        num_partitions = math.ceil(edge_count / edges_per_task)

    components = levels.pop()
    for level in reversed(levels):
        component_mapping = components.selectExpr(
            "node AS component", "component AS merged"
        )
        components = skew_join(
            level, component_mapping, ["component"], "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return materialize(components)


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    # The final iteration is correct only with all edges in one partition; by then, few edges remain.
    partitioned_edges = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    ranked_edges = partitioned_edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    return ranked_edges.mapInArrow(kernels.local_components, "node string, root string")
