"""Graph algorithms over products and event types, as iterated Spark joins.

* Connected components shorten all paths by half in every round, so even a
  long chain is done in a few rounds.  Co-view components link the products
  of a session to its smallest one instead of linking all product pairs.
* PageRank solves x = 1/n + d * P^T x by iteration and normalises x at the
  end, which equals PageRank with dangling nodes spreading their rank
  evenly; no global sum is needed inside the loop.
* The steady state of the event-type chain squares the table of transition
  shares, so its rounds grow with the logarithm of the steps taken.

Loops cut their lineage with ``checkpoint()`` into the session's checkpoint
folder every few rounds, so plans stay small and a lost executor only
recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.behaviour import event_transitions
from shopflow.operators.metrics import VIEW
from shopflow.runtime import checkpointed

DAMPING = 0.85


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node of the undirected graph ``edges`` (src, dst).

    ``component_id`` is the smallest node reachable.  Each round links every
    node's larger neighbours to its smallest one and then its smaller
    neighbours likewise (alternating large and small stars), which shortens
    paths by half, so rounds grow with the logarithm of the longest path.
    The loop ends when a round leaves the edges as they were.  Edges with a
    NULL end and self-loops are ignored.
    """
    a, b = F.col("src"), F.col("dst")
    links = checkpointed(
        edges.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct()
    )
    before = _digest(links)
    while before[0]:
        both = links.unionByName(links.select(b.alias("src"), a.alias("dst")))
        smallest = checkpointed(both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root")))
        large = checkpointed(
            both.where(b > a).join(smallest, "src").select(b.alias("src"), F.col("root").alias("dst")).distinct()
        )
        smallest = checkpointed(large.groupBy("src").agg(F.min("dst").alias("root")))
        links = checkpointed(
            large.join(smallest, "src")
            .where(b != F.col("root"))
            .select(b.alias("src"), F.col("root").alias("dst"))
            .unionByName(smallest.select("src", F.col("root").alias("dst")))
            .distinct()
        )
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("dst").alias("node")).distinct()
    return links.select(a.alias("node"), b.alias("component_id")).unionByName(
        roots.select("node", F.col("node").alias("component_id"))
    )


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to tell whether a round changed anything."""
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")),
            F.bit_xor(F.xxhash64("dst", "src")),
        ).first()
    )


def co_view_components(events: DataFrame) -> DataFrame:
    """(product_id, component_id): components of products viewed in a common session.

    Every product of a session is linked to the session's smallest product,
    so a session adds one edge per product.  Both join inputs are stored
    first, which lets Spark split a session that holds very many products.
    """
    pairs = checkpointed(
        events.where(
            (F.col("event_type") == F.lit(VIEW))
            & F.col("user_session").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select("user_session", "product_id")
        .distinct()
    )
    smallest = checkpointed(pairs.groupBy("user_session").agg(F.min("product_id").alias("dst")))
    edges = pairs.join(smallest, "user_session").select(F.col("product_id").alias("src"), "dst")
    products = pairs.select("product_id").distinct()
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    return products.join(components, "product_id", "left").select(
        "product_id", F.coalesce("component_id", "product_id").alias("component_id")
    )


def product_edges(events: DataFrame) -> DataFrame:
    """Weighted edges a -> b between consecutive distinct products of a session.

    Rows are ordered by time, then product id.  Consecutive rows are found
    within (session, minute) buckets by a window and across buckets from
    each bucket's first and last row, so a hot session is spread over its
    minutes rather than sorted in one task.
    """
    rows = events.where(
        F.col("user_session").isNotNull() & F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
    ).select(
        "user_session",
        "event_time",
        "product_id",
        F.floor(F.unix_micros("event_time") / 60_000_000).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("user_session", "_bucket").orderBy("event_time", "product_id")
    inner = (
        rows.withColumn("_prev", F.lag("product_id").over(in_bucket))
        .where(F.col("_prev").isNotNull())
        .select(F.col("_prev").alias("src"), F.col("product_id").alias("dst"))
    )
    key = F.struct("event_time", "product_id")
    ends = rows.groupBy("user_session", "_bucket").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    across = (
        ends.withColumn("_prev", F.lag("_last").over(Window.partitionBy("user_session").orderBy("_bucket")))
        .where(F.col("_prev").isNotNull())
        .select(F.col("_prev.product_id").alias("src"), F.col("_first.product_id").alias("dst"))
    )
    return (
        inner.unionByName(across)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 5e-10,
    max_rounds: int = 400,
    checkpoint_every: int = 10,
) -> DataFrame:
    """(node, rank) for ``nodes`` (column ``node``) and weighted ``edges`` (src, dst, w).

    Ends when all ranks together are within ``tol`` of the fixed point.  A
    round shrinks the distance to it by ``damping`` at least, so the distance
    follows from how far the ranks moved since the last checkpoint.
    """
    nodes = checkpointed(nodes.select("node").distinct())
    n = nodes.count()
    edges = checkpointed(edges)
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    probs = checkpointed(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    base = 1.0 / n if n else 0.0
    seed = nodes.select("node", F.lit(base).alias("x"))
    x = stored = seed
    shrink = damping**checkpoint_every
    for i in range(1, max_rounds + 1):
        # Every node gets the base term; linked nodes add their damped inflow.
        # One union and one aggregate per round, instead of an aggregate and
        # a join back to the node list.
        inflow = x.join(probs, x["node"] == probs["src"]).select(
            F.col("dst").alias("node"), (F.lit(damping) * F.col("x") * F.col("p")).alias("x")
        )
        x = seed.unionByName(inflow).groupBy("node").agg(F.sum("x").alias("x"))
        if i % checkpoint_every == 0:
            x = checkpointed(x)
            moved = (
                x.alias("a").join(stored.alias("b"), "node")
                .agg(F.sum(F.abs(F.col("a.x") - F.col("b.x"))).alias("d"), F.sum("a.x").alias("s"))
                .first()
            )
            stored = x
            if not n or moved["d"] * shrink / (1 - shrink) <= tol * moved["s"]:
                break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def product_pagerank(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of products over consecutive-product edges within sessions."""
    nodes = events.where(
        F.col("user_session").isNotNull() & F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
    ).select(F.col("product_id").alias("node"))
    ranks = pagerank(nodes, product_edges(events), damping)
    return ranks.select(F.col("node").alias("product_id"), F.col("rank").alias("pagerank"))


def _distance(one: DataFrame, other: DataFrame) -> float:
    """Sum of the differences between two tables of shares (state, r)."""
    both = one.select("state", "r").unionByName(other.select("state", (-F.col("r")).alias("r")))
    return both.groupBy("state").agg(F.sum("r").alias("r")).agg(F.sum(F.abs("r"))).first()[0]


def stationary_shares(transitions: DataFrame, tol: float = 1e-12, max_doublings: int = 60) -> DataFrame:
    """Long-run shares of a Markov chain given (from_type, to_type, transition_count).

    Starts from the uniform distribution over all types seen; a type without
    outgoing transitions moves to every type with equal chance.  The table of
    transition shares is squared until the shares settle, so it holds a row
    for every pair of types.  A chain that goes round in circles for ever has
    no such shares, which is an error.
    """
    counts = checkpointed(
        transitions.where(F.col("from_type").isNotNull() & F.col("to_type").isNotNull()).select(
            "from_type", "to_type", F.col("transition_count").cast("double").alias("p")
        )
    )
    states = checkpointed(counts.select(F.explode(F.array("from_type", "to_type")).alias("state")).distinct())
    n = states.count()
    if n == 0:
        return states.select(F.col("state").alias("event_type"), F.lit(0.0).alias("steady_share"))

    def as_shares(table: DataFrame) -> DataFrame:
        return checkpointed(table.withColumn("p", F.col("p") / F.sum("p").over(Window.partitionBy("from_type"))))

    def after(power: DataFrame) -> DataFrame:
        return power.groupBy(F.col("to_type").alias("state")).agg((F.sum("p") / n).alias("r"))

    ends = states.join(counts, states["state"] == counts["from_type"], "left_anti")
    onward = (
        ends.withColumn("_all", states.agg(F.collect_list("state")).scalar())
        .select(F.col("state").alias("from_type"), F.explode("_all").alias("to_type"), F.lit(1.0).alias("p"))
    )
    step = power = as_shares(counts.unionByName(onward))
    for _ in range(max_doublings):
        first, then = power.alias("a"), power.alias("b")
        squared = as_shares(
            first.join(then, F.col("a.to_type") == F.col("b.from_type"))
            .groupBy(F.col("a.from_type"), F.col("b.to_type"))
            .agg(F.sum(F.col("a.p") * F.col("b.p")).alias("p"))
        )
        settled = _distance(after(squared), after(power)) <= tol
        power = squared
        if settled:
            break
    else:
        raise RuntimeError(f"the shares did not settle in {max_doublings} doublings")
    shares = checkpointed(after(power))
    moved = (
        shares.join(step, shares["state"] == step["from_type"])
        .groupBy(F.col("to_type").alias("state"))
        .agg(F.sum(F.col("r") * F.col("p")).alias("r"))
    )
    if _distance(shares, moved) > 1000 * tol:
        raise RuntimeError("the chain goes round in circles, so its shares never settle")
    return states.join(shares, "state", "left").select(
        F.col("state").alias("event_type"), F.coalesce("r", F.lit(0.0)).alias("steady_share")
    )


def event_type_steady_state(events: DataFrame) -> DataFrame:
    """Long-run share of each event type under the chain of observed transitions."""
    return stationary_shares(event_transitions(events))
