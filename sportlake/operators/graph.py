"""Graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregations over edge and vertex DataFrames. Every
few rounds the working DataFrame is checkpointed to the session's checkpoint
folder, which cuts the lineage (so plans stay small and a lost executor only
costs the rounds since the last checkpoint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         checkpoint_every: int = 1, sort_merge: bool = False) -> DataFrame:
    """Label every vertex with the smallest vertex id reachable from it.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label. Labels only ever decrease and are always ids in the same
    component, so the loop ends with the component minimum. With
    ``sort_merge`` no join broadcasts, for sessions that search often: the
    broadcasts of many rounds would pile up in the driver. Returns
    ``(vertex, component)``.
    """
    side = (lambda df: df.hint("merge")) if sort_merge else (lambda df: df)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both = _cut(both)
    labels = both.select(F.col("u").alias("vertex")).distinct().withColumn("label", F.col("vertex"))
    labels = _cut(labels)
    rounds = 0
    while True:
        rounds += 1
        from_neighbours = both.join(side(labels.withColumnRenamed("vertex", "u")), "u").groupBy(
            F.col("v").alias("vertex")).agg(F.min("label").alias("nl"))
        step = labels.join(side(from_neighbours), "vertex", "left").select(
            "vertex", F.least("label", F.coalesce("nl", "label")).alias("label"))
        hop = step.select(F.col("vertex").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(side(hop), "label", "left").select(
            "vertex", F.least("label", F.coalesce("hop", "label")).alias("label"))
        jumped = _cut(jumped) if rounds % checkpoint_every == 0 else jumped.cache()
        changed = (
            jumped.select("vertex", F.col("label").alias("new"))
            .join(side(labels.select("vertex", F.col("label").alias("old"))), "vertex")
            .where(F.col("new") != F.col("old")).limit(1).count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("component"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, rounds_per_cut: int = 5) -> DataFrame:
    """Weighted PageRank to its fixed point; scores sum to 1.

    ``score(v) = (1-d)/N + d * (sum over u->v of score(u) w(u,v)/W(u) + D/N)``,
    where ``W(u)`` is u's total out-weight and ``D`` the total score of
    vertices with no out-edges.

    Because the dangling mass is spread uniformly, like the teleport term,
    the scores are the normalised solution of ``x = d * P'x + 1/N`` (with
    ``P`` the out-edge transition matrix, dangling rows left empty). Iterating
    that form needs no global sum per round, so each round reads the previous
    vector once: one aggregation and one join per round, and a lineage cut
    every ``rounds_per_cut`` rounds. The vector starts at the mass it keeps
    when no vertex dangles, and convergence is judged on the normalised
    scores at each cut (largest change over the block below ``tol``), since
    only their shape, not the total mass, has to settle. Returns
    ``(vertex, score)``.
    """
    e = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("out_weight"))
    e = _cut(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("p")))
    vertices = _cut(e.select(F.col("u").alias("vertex")).unionByName(e.select(F.col("v").alias("vertex"))).distinct())
    n = vertices.count()
    x = _cut(vertices.select("vertex", F.lit(1.0 / (n * (1.0 - damping))).alias("x")))
    total = 1.0 / (1.0 - damping)
    while True:
        prev, prev_total = x, total
        for _ in range(rounds_per_cut):
            flow = e.join(x, x["vertex"] == e["u"]).groupBy(F.col("v").alias("vertex")).agg(
                F.sum(F.col("x") * F.col("p")).alias("inflow"))
            x = vertices.join(flow, "vertex", "left").select(
                "vertex", (F.lit(1.0 / n) + damping * F.coalesce("inflow", F.lit(0.0))).alias("x"))
        x = _cut(x)
        total = x.agg(F.sum("x")).first()[0]
        delta = x.join(prev.select("vertex", F.col("x").alias("old")), "vertex").agg(
            F.max(F.abs(F.col("x") / F.lit(total) - F.col("old") / F.lit(prev_total)))).first()[0]
        if delta is None or delta < tol:
            return x.select("vertex", (F.col("x") / F.lit(total)).alias("score"))
