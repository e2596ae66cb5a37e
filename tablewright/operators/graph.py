"""Connected components of a bipartite graph of entities and the attributes they share.

Entities (services, customers) are linked when they share an attribute value
(a billing code, a taxpayer number, a contact). Each round contracts the graph:

1. every entity gets a random rank, drawn anew each round;
2. each attribute names the lowest-ranked of its entities, and each entity moves
   to the lowest-ranked one that any of its attributes names;
3. entities that moved together become one, repeated links go, and so do the
   attributes that are left with a single entity.

Random ranks halve even a long chain of links in each round, so the rounds grow
with the logarithm of the chain, and each works on fewer links than the last. The
rounds end when no attribute links two entities. The moves are then followed from
the last round back to the first, and each group takes its smallest entity's name.

Each round's moves and links are written to the shared folder, which cuts the
lineage and lets a job that loses an executor go on from there. No pairs of
entities within an attribute are formed: an attribute shared by a large share of
the entities costs a grouped minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablewright.session import materialize


def connected_components(edges: DataFrame, entity: str = "entity", attribute: str = "attribute") -> DataFrame:
    """Label each entity of ``edges`` with the smallest entity of its component.

    ``edges`` holds one row per (entity, attribute) link; rows with a NULL in
    either column are ignored and repeated rows change nothing. Returns
    ``(entity, component)`` with one row per linked entity.
    """
    links = (
        edges.select(F.col(entity).alias("e"), F.col(attribute).alias("a"))
        .where(F.col("e").isNotNull() & F.col("a").isNotNull())
        .distinct()
    )
    links = materialize(links, "links")
    entities, moves = links.select("e").distinct(), []
    while True:
        rank = F.struct(F.xxhash64(F.lit(len(moves)), "e"), "e")
        named = links.groupBy("a").agg(F.min(rank).alias("named"), F.count(F.lit(1)).alias("n")).where("n > 1")
        linked = links.join(named.select("a", "named"), "a")
        moved = materialize(linked.groupBy("e").agg(F.min("named")["e"].alias("to")), "moves")
        if moved.isEmpty():
            break
        moves.append(moved)
        links = materialize(links.join(moved, "e").select(F.col("to").alias("e"), "a").distinct(), "links")
    labels = entities.select("e", F.col("e").alias("root"))
    if moves:
        follow = moves.pop()
        while moves:
            later = follow.select(F.col("e").alias("to"), F.col("to").alias("last"))
            follow = moves.pop().join(later, "to", "left").select("e", F.coalesce("last", "to").alias("to"))
        labels = materialize(entities.join(follow, "e", "left").select("e", F.coalesce("to", "e").alias("root")), "labels")
    smallest = labels.groupBy("root").agg(F.min("e").alias("component"))
    return labels.join(smallest, "root").select(F.col("e").alias(entity), "component")


def component_sizes(labels: DataFrame, entity: str = "entity", component: str = "component") -> DataFrame:
    """Add ``component_size``: the number of entities sharing each component label.

    Sizes are a grouped count joined back on the label, rather than a window
    over the label, so one giant component is not sorted in a single task.
    """
    sizes = labels.groupBy(component).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, component)
