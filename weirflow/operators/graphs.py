"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from weirflow.operators.joins import salted_lookup_join
from weirflow.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges (a, b), assign a `component` ID to each `node` connected to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is merged into its
    minimum-hash neighbour, with a new hash seed per iteration. The graph shrinks by a constant
    factor each time and finished components drop out, so the total cost is a small multiple of
    the first iteration's.
    """
    edges = _distinct_edges(links)
    iterations: list[tuple[DataFrame, int]] = []
    while (edge_count := edges.count()) > 0:
        labels = materialize(
            _find_min_hash_neighbours(edges, seed=len(iterations)), "component-leaders"
        )
        max_nodes = 2 * edge_count
        iterations.append((labels, max_nodes))
        edges = _distinct_edges(_relabel_nodes(edges, max_nodes, ["a", "b"], labels))
    components = edges.toDF("node", "component")
    for labels, max_nodes in reversed(iterations):
        components = _relabel_nodes(labels, max_nodes, ["component"], components)
    return components


def _distinct_edges(links: DataFrame) -> DataFrame:
    ordered = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a <> b").distinct(), "component-edges")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    hashed_endpoints = (
        struct(
            xxhash64(lit(str(seed)), endpoint).alias("rank"), col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("component"))
    )


def _relabel_nodes(
    rows: DataFrame, at_most: int, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace node IDs in `columns` with their component IDs, leaving unmapped nodes unchanged."""
    # Keep the original IDs until all joins are done, since salting relies on distinct rows.
    joined = rows
    for column in columns:
        mapping = labels.select("node", "component").toDF(column, f"new_{column}")
        joined = salted_lookup_join(
            joined,
            mapping,
            [column],
            "left",
            counted_on=rows,
            at_most=at_most,
            shuffled=True,
        )
    new_labels = {column: coalesce(f"new_{column}", column) for column in columns}
    return joined.withColumns(new_labels).select(*rows.columns)


def trace_roots(parents: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Compute `root`, `depth` and `in_loop` for rows with a unique `node` and nullable `parent`.

    A parent with no row of its own is a root. Pointer jumping doubles the distance covered by each
    unresolved node per iteration. As long as any unresolved node leads to a root, the nearest one
    resolves in the next iteration, so once none resolve, all remaining nodes are on or lead into
    cycles. Each of `sum_columns` is replaced by its sum along the path to the root.
    """
    accumulated_columns = ["depth", *sum_columns]
    has_parent = col("parent").isNotNull()
    initial_state = parents.select(
        "node",
        coalesce("parent", "node").alias("ahead"),
        has_parent.cast("bigint").alias("depth"),
        has_parent.alias("is_open"),
        *sum_columns,
    )
    frontier = all_nodes = materialize(initial_state, "chain-links")
    resolved = frontier.filter("NOT is_open")
    previous_count = 0
    unresolved_count = frontier.filter("is_open").count()
    while unresolved_count not in (0, previous_count):
        ancestors = all_nodes.select(
            col("node").alias("ahead"),
            struct("ahead", "is_open", *accumulated_columns).alias("onward"),
        )
        joined = salted_lookup_join(
            frontier.filter("is_open"),
            ancestors,
            ["ahead"],
            "left",
            at_most=unresolved_count,
        )
        next_frontier = joined.select(
            "node",
            coalesce("onward.ahead", "ahead").alias("ahead"),
            *(
                (col(name) + coalesce(f"onward.{name}", lit(0))).alias(name)
                for name in accumulated_columns
            ),
            coalesce("onward.is_open", lit(False)).alias("is_open"),
        )
        frontier = materialize(next_frontier, "chain-links")
        all_nodes = resolved.unionByName(frontier)
        resolved = all_nodes.filter("NOT is_open")
        previous_count = unresolved_count
        unresolved_count = frontier.filter("is_open").count()
    return all_nodes.select(
        "node",
        when(~col("is_open"), col("ahead")).alias("root"),
        *(when(~col("is_open"), col(name)).alias(name) for name in accumulated_columns),
        col("is_open").alias("in_loop"),
    )
