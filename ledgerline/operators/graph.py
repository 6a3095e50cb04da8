"""Graph operators over edge DataFrames: reachability, connected components, feedback
loops and layers.

All are set-based: each round joins the edges with what the last round found.  Every round
is written to the shared folder, so plans stay short and a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import StepTables


def reachability(edges: DataFrame, src: str = "src", dst: str = "dst", max_hops: int | None = None) -> DataFrame:
    """All (src, dst, hops) with a directed path of >= 1 edge; hops = shortest length.

    Breadth-first: a round keeps only pairs not seen before, so a pair is first found at its
    shortest hop count.  The loop runs once per hop (the graph's depth).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("__mid"), F.col(dst).alias("dst")).distinct().checkpoint(eager=True)
    paths = e.select(F.col("__mid").alias("src"), "dst", F.lit(1).alias("hops"))
    frontier = paths.select("src", "dst")
    hops = 1
    while max_hops is None or hops < max_hops:
        step = frontier.select("src", F.col("dst").alias("__mid")).join(e, "__mid").select("src", "dst")
        # Anti-join first: the distinct then reuses its (src, dst) partitioning, two
        # shuffles per round instead of three.
        new = step.join(paths.select("src", "dst"), ["src", "dst"], "left_anti").distinct().checkpoint(eager=True)
        if new.isEmpty():
            break
        hops += 1
        # Each round's pairs are checkpointed; the union only references those pieces.
        paths = paths.unionByName(new.withColumn("hops", F.lit(hops)))
        frontier = new
    return paths


def _state() -> dict[str, Column]:
    """Row count and an order-free fingerprint of links: equal states mean that a round changed nothing."""
    return {"rows": F.count(F.lit(1)), "links": F.bit_xor(F.xxhash64("a", "b"))}


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every vertex that isn't the smallest of its component.

    Links are undirected; self-links, repeated links and links with a null end are ignored.
    Each vertex follows its smallest neighbour to that one's own smallest, then hands the result to
    its other neighbours, until all links point at the smallest member.  Rounds grow with the
    logarithm of the longest chain.  Each half of a round reads its input twice and is written,
    so plans keep their size; a vertex with very many links is joined, never gathered.
    """
    steps = StepTables(links.sparkSession, "components", keep=2)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = steps.write(links.where("a != b and a is not null and b is not null").distinct(), **_state())
    seen, state = None, steps.observed
    while state != seen and state.get("rows"):
        via = links.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "via")
        links = steps.write(
            links.join(via, F.col("b") == F.col("via"), "left").select("a", F.coalesce("least", "b").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        pair = lambda x, y: F.struct(F.col(x).alias("a"), F.col(y).alias("b"))
        own_and_moved = F.when(F.col("b") == F.col("least"), F.array(pair("a", "least"))).otherwise(
            F.array(pair("a", "least"), pair("b", "least")))
        links = steps.write(
            links.join(least, "a").select(F.explode(own_and_moved).alias("l")).select("l.a", "l.b").distinct(), **_state())
        seen, state = state, steps.observed
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _spread(values: DataFrame, edges: DataFrame, better, steps: StepTables) -> DataFrame:
    """Pass ``value`` along edges until every vertex holds the ``better`` of its own and all that reach it.

    Only vertices that changed in the last round pass theirs on.
    """
    changed = values
    while True:
        offers = edges.join(changed.select(F.col("id").alias("src"), "value"), "src")
        offers = offers.groupBy(F.col("dst").alias("id")).agg(better("value").alias("offer"))
        both = values.join(offers, "id", "left").select("id", F.col("value").alias("old"), "offer")
        least_or_greatest = {F.min: F.least, F.max: F.greatest}[better]
        table = steps.write(both.select("id", least_or_greatest("old", "offer").alias("value"), "old"),
                            changed=F.count_if(F.col("value") != F.col("old")))
        changed = table.where("value != old").select("id", "value")
        values = table.select("id", "value")
        if not steps.observed.get("changed"):
            return values


def _inner_edges(edges: DataFrame, steps: StepTables) -> DataFrame:
    """Drop edges at vertices that nothing enters or nothing leaves, until none is left: no loop uses them."""
    left = edges.count()
    while left:
        entered, leaving = edges.select(F.col("dst").alias("src")), edges.select(F.col("src").alias("dst"))
        edges = steps.write(edges.join(entered, "src", "left_semi").join(leaving, "dst", "left_semi").select("src", "dst"),
                            rows=F.count(F.lit(1)))
        before, left = left, steps.observed.get("rows", 0)
        if left == before:
            break
    return edges


def feedback_loops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, component)`` for every vertex that lies on a loop with others; component = its smallest member.

    Vertices that reach each other share a component.  The closure is never listed: the smallest
    label spreads along the edges, and whatever leads back to the vertex it came from, by edges
    within that label, forms its component.  The rest is searched again.
    """
    steps = StepTables(edges.sparkSession, "loops", keep=6)
    found = StepTables(edges.sparkSession, "loops-found")
    rest = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src != dst").distinct()
    rest = _inner_edges(steps.write(rest), steps)
    groups = None
    while not rest.isEmpty():
        rest = found.write(rest)
        vertices = rest.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        labels = found.write(_spread(vertices.withColumn("value", F.col("id")), rest, F.min, steps))
        start, end = (labels.select(F.col("id").alias(v), F.col("value").alias(f"{v}_label")) for v in ("src", "dst"))
        inside = found.write(rest.join(start, "src").join(end, "dst").where("src_label = dst_label").select("src", "dst"))
        back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        # 1 marks the label's own vertex; it spreads backwards over the edges within the label.
        marks = labels.select("id", (F.col("id") == F.col("value")).cast("int").alias("value"))
        marks = _spread(marks, back, F.max, steps).where("value = 1").select("id")
        members = found.write(labels.join(marks, "id").withColumnRenamed("value", "component"))
        # A label whose own vertex is on no loop has that vertex as its only member.
        real = members.groupBy("component").count().where("count > 1").select("component")
        real = members.join(real, "component", "left_semi").select("id", "component")
        groups = real if groups is None else groups.unionByName(real)
        done = members.select(F.col("id").alias("src"))
        open_edges = inside.join(done, "src", "left_anti").join(done.withColumnRenamed("src", "dst"), "dst", "left_anti")
        rest = _inner_edges(steps.write(open_edges.select("src", "dst")), steps)
    if groups is None:
        vertex = edges.select(F.col(src).alias("id"), F.col(src).alias("component"))
        return vertex.limit(0)
    return groups


def layers(vertices: DataFrame, edges: DataFrame, weight: Column | None = None) -> DataFrame:
    """``(id, layer)``: the weight of the heaviest path that ends at each vertex, 0 where nothing enters.

    ``edges`` hold ``src`` and ``dst`` and must be free of loops; each counts ``weight``, 1 by default.
    """
    steps = StepTables(vertices.sparkSession, "layers", keep=3)
    edges = StepTables(vertices.sparkSession, "layer-edges").write(
        edges.select("src", "dst", (F.lit(1) if weight is None else weight).cast("int").alias("weight")).distinct())
    values = steps.write(vertices.select("id", F.lit(0).alias("layer")))
    changed = values
    while True:
        offers = edges.join(changed.withColumnRenamed("id", "src"), "src")
        offers = offers.groupBy(F.col("dst").alias("id")).agg(F.max(F.col("layer") + F.col("weight")).alias("offer"))
        both = values.join(offers, "id", "left").select("id", F.greatest("layer", "offer").alias("layer"), F.col("layer").alias("old"))
        table = steps.write(both, changed=F.count_if(F.col("layer") != F.col("old")))
        changed = table.where("layer != old").select("id", "layer")
        values = table.select("id", "layer")
        if not steps.observed.get("changed"):
            return values
