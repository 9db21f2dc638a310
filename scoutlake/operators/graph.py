"""Connected components and PageRank on DataFrames. Node ids are bigints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoutlake.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_parquet_with_count,
)
from scoutlake.functions.sql import sql_number
from scoutlake.operators.joins import broadcast_if_small, join_on, with_group_aggregates
from scoutlake.operators.summaries import grouped_summary


def group_by_shared_values(df: DataFrame, node_col: str, via: str) -> DataFrame:
    """Group nodes that are transitively connected by shared ``via`` values. Null values create no edges.

    Returns each distinct ``node_col`` value with ``component``, the smallest node in its group. Nodes that share a
    value are linked to the smallest of them rather than pairwise, so a frequent value adds at most one edge per row.
    ``df`` is read three times, so materialize it first.
    """
    value_groups = grouped_summary(
        df,
        [via],
        {"dst": f"min({node_col})", "shared": f"min({node_col}) < max({node_col})"},
    )
    edges = join_on(
        df, value_groups.filter(f"shared AND {via} IS NOT NULL"), [via]
    ).selectExpr(f"{node_col} AS src", "dst")
    components = connected_components(edges)
    nodes = (
        df.selectExpr(f"{node_col} AS node").distinct().join(components, "node", "left")
    )
    return nodes.selectExpr(
        f"node AS {node_col}", "coalesce(component, node) AS component"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another node with its ``component``, the smallest connected node.

    Each iteration merges nodes that select the same neighbour, until no edges remain. Even iterations select the
    smallest id, which collapses a star centred on its smallest node in one step. Odd iterations use a new random order,
    which shrinks even a long path by a constant factor, so the iteration count is logarithmic in the graph size.
    """
    contractions = []
    while True:
        canonical_edges = edges.filter("src <> dst").selectExpr(
            "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )
        edges, edge_count = materialize_parquet_with_count(canonical_edges.distinct())
        if not edge_count:
            break
        contractions.append(
            materialize_parquet_with_count(
                _contract_edges(edges, seed=len(contractions))
            )[0]
        )
        for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
            mapping = contractions[-1].withColumnRenamed("node", endpoint)
            edges = join_on(edges, mapping, [endpoint]).selectExpr(
                f"merged AS {endpoint}", other_endpoint
            )

    components = (contractions.pop() if contractions else edges).toDF(
        "node", "component"
    )
    for contraction in reversed(contractions):
        joined = join_on(
            contraction,
            components.withColumnRenamed("node", "merged"),
            ["merged"],
            "left",
        )
        components = joined.selectExpr(
            "node", "coalesce(component, merged) AS component"
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``score`` after exactly ``iterations`` steps on edges with ``src``, ``dst`` and ``weight``.

    Scores start uniform and sum to 1. Dangling nodes distribute their score evenly over all nodes. Both
    inputs are read several times, so materialize them first.

    A score is the sum of incoming contributions plus a base score common to all nodes. Only the contributions are
    stored in a table; the base is derived from the remaining probability mass, measured while that table is written.
    """
    node_count = max(nodes.count(), 1)
    edges_with_totals = with_group_aggregates(edges, ["src"], {"total": "sum(weight)"})
    transitions = materialize(
        edges_with_totals.selectExpr(
            "src AS node", "dst", f"{sql_number(damping)} * weight / total AS share"
        )
    )
    incoming = nodes.selectExpr("node", "0D AS received").limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        contributions = transitions.join(
            broadcast_if_small(incoming, node_count), "node", "left"
        ).selectExpr(
            "dst AS node",
            f"share * (coalesce(received, 0) + {sql_number(base_score)}) AS flow",
        )
        incoming, metrics = materialize_with_metrics(
            grouped_summary(contributions, ["node"], {"received": "sum(flow)"}),
            {"passed_on": "sum(received)"},
        )
        base_score = (1 - (metrics["passed_on"] or 0)) / node_count
    scored = nodes.select("node").join(incoming, "node", "left")
    return scored.selectExpr(
        "node", f"coalesce(received, 0) + {sql_number(base_score)} AS score"
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``merged``, the smallest node with the same selected neighbour. A node may select itself."""
    priorities = {
        endpoint: f"xxhash64({endpoint}, {seed})" if seed % 2 else endpoint
        for endpoint in ("src", "dst")
    }
    min_endpoint = f"least({', '.join(f'struct({priority} AS lot, {endpoint} AS id)' for endpoint, priority in priorities.items())})"
    candidates = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"{min_endpoint} AS pick"
    )
    selections = grouped_summary(
        candidates, ["node"], {"pick": "min_by(pick.id, pick.lot)"}
    )
    return with_group_aggregates(selections, ["pick"], {"merged": "min(node)"}).drop(
        "pick"
    )
