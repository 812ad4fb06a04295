"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise_table

_POINTER_HOPS = 3


def with_component(
    nodes_df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    output_col: str = "component",
) -> DataFrame:
    """Label each row with its connected component id, given the undirected edges ``(a, b)`` in ``edges_df``.

    Each iteration links nodes to their lowest-hash neighbour and contracts the resulting trees.
    The graph shrinks by a constant factor each time, so even a long chain takes O(log n) iterations.
    """
    labelled_df = nodes_df.withColumn(output_col, F.col(node_col))
    edges_df = materialise_table(_normalise_edges(edges_df))
    while edge_count := edges_df.count():
        # The edge count strictly decreases, so using it as the salt gives each iteration a different hash function.
        leaders_df = _find_leaders(edges_df, salt=edge_count)
        labelled_df = _relabel(labelled_df, output_col, leaders_df)
        edges_df = materialise_table(
            _normalise_edges(
                _relabel(_relabel(edges_df, "a", leaders_df), "b", leaders_df)
            )
        )
    return labelled_df


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_leaders(edges_df: DataFrame, salt: int) -> DataFrame:
    """Map each node that has a lower-hash neighbour to an ancestor, following parent pointers for a few hops."""

    def priority_sql(node_col: str) -> str:
        return f"(xxhash64({node_col}, {salt}) AS hash, {node_col} AS node)"

    parents_df = broadcast_if_small(
        edges_df.selectExpr("stack(2, a, b, b, a) AS (_node, _leader)")
        .filter(f"{priority_sql('_leader')} < {priority_sql('_node')}")
        .groupBy("_node")
        .agg(F.min(F.expr(priority_sql("_leader")))["node"].alias("_leader"))
    )
    ancestors_df = parents_df.toDF("start", "end")
    for _ in range(_POINTER_HOPS):
        ancestors_df = _relabel(ancestors_df, "end", parents_df)
    return broadcast_if_small(ancestors_df.toDF("_node", "_leader"))


def _relabel(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    joined_df = df.join(leaders_df, F.expr(f"{column} = _node"), "left")
    return joined_df.selectExpr(
        *(
            f"coalesce(_leader, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
