"""Graph walks over link columns, as iterative DataFrame jobs.

* ``connected_components`` - min-label propagation with pointer shortcuts.
* ``follow_links``         - where each node's chain of links ends (pointer
                             doubling), with loop detection.
* ``walk_up``              - step-by-step walk that also records the path.

Each round is a join plus an aggregate; Spark's driver only loops over rounds
and reads one count per round.  Round results are checkpointed to the
session's checkpoint folder, so the lineage stays short and a lost executor
only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlake.session import cut_lineage as _cut


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected edge list with the smallest node id of its component.

    Returns ``node, component``.  Each round lets every edge pull both ends
    down to the smaller label, then shortcuts ``label := label(label)``, which
    halves long chains; it stops when no label changes.
    """
    e = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
             .filter(F.col("a") != F.col("b")).distinct())
    labels = _cut(e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node")))
                  .distinct().withColumn("label", F.col("node")))
    while True:
        la = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        lb = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        m = e.join(la, "a").join(lb, "b").select("a", "b", F.least("la", "lb").alias("m"))
        pulled = m.select(F.col("a").alias("node"), "m").union(m.select(F.col("b").alias("node"), "m")) \
            .groupBy("node").agg(F.min("m").alias("m"))
        step = labels.join(pulled, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("m", "label")).alias("label"))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        shortcut = step.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("label2", "label")).alias("label"), "old")
        # One job per round: the new labels are materialised with a flag
        # telling whether they moved, and the check reads the stored rows.
        shortcut = _cut(shortcut.withColumn("moved", F.col("label") != F.col("old")))
        labels = shortcut.select("node", "label")
        if shortcut.filter("moved").limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")


def follow_links(links: DataFrame, node: str = "node", nxt: str = "next") -> DataFrame:
    """Follow each node's single outgoing link until the chain ends or repeats.

    ``links`` has one row per node with its link target (NULL for none).  A
    walk from ``v`` follows links and stops at the first node that has no
    link, is not a node of ``links`` (an unknown id), or was already visited.
    Returns, for every node with a link: ``node, last, steps, in_loop`` where
    ``last`` is the node where the walk stopped and ``steps`` the number of
    links followed (a repeated node is reached, so a self link gives 1).

    Uses pointer doubling: after round ``r`` every pointer jumps ``2^r`` links,
    so the number of rounds is logarithmic in the longest chain.  Nodes on a
    loop are found as the targets of jumps longer than the node count; the
    tail up to the loop is then walked with loop nodes treated as ends.
    """
    spark = links.sparkSession
    base = links.select(F.col(node).alias("v"), F.col(nxt).alias("t"))
    n_nodes = base.count()
    rounds = max(1, (max(n_nodes, 1) - 1).bit_length() + 1)

    # Terminal nodes: unknown ids, or nodes without a link.
    with_link = base.filter(F.col("t").isNotNull())
    known = base.select("v")

    def double(ptr: DataFrame) -> DataFrame:
        """ptr: v, j, d, done.  Jump until 2^rounds links or until every pointer is done; those are set aside."""
        ptr = _cut(ptr)
        settled, moving = ptr.filter("done"), ptr.filter("NOT done")
        for _ in range(rounds):
            if moving.limit(1).count() == 0:
                break
            hop = settled.union(moving).select(F.col("v").alias("j"), F.col("j").alias("j2"),
                                               F.col("d").alias("d2"), F.col("done").alias("done2"))
            moved = _cut(moving.join(hop, "j", "left").select(
                "v", F.coalesce("j2", "j").alias("j"), (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
                F.coalesce("done2", F.lit(True)).alias("done")))
            settled, moving = settled.union(moved.filter("done")), moved.filter("NOT done")
        return settled.union(moving)

    # First pass: chains that end at a node without link or an unknown id.
    ends = known.join(with_link.select("v"), "v", "left_anti").withColumn("stop", F.lit(True))
    ptr = with_link.select("v", F.col("t").alias("j"), F.lit(1).cast("long").alias("d")) \
        .join(ends.select(F.col("v").alias("j"), "stop"), "j", "left") \
        .join(known.select(F.col("v").alias("j"), F.lit(True).alias("is_known")), "j", "left") \
        .select("v", "j", "d", (F.coalesce("stop", F.lit(False)) | F.col("is_known").isNull()).alias("done"))
    first = double(ptr)
    finished = first.filter("done").select(F.col("v").alias("node"), F.col("j").alias("last"),
                                          F.col("d").alias("steps"), F.lit(False).alias("in_loop"))
    looping = first.filter(~F.col("done"))
    # Nodes on loops: where jumps longer than the node count land.
    on_loop = _cut(looping.select(F.col("j").alias("v")).distinct())
    if on_loop.limit(1).count() == 0:
        return finished
    # Loop id (smallest member) and loop length, by doubling a min along the loop.
    lp = _cut(with_link.join(on_loop, "v").select("v", F.col("t").alias("j"), F.col("v").alias("m")))
    loop_nodes = on_loop.count()
    for _ in range(max(1, (loop_nodes - 1).bit_length() + 1)):
        hop = lp.select(F.col("v").alias("j"), F.col("j").alias("j2"), F.col("m").alias("m2"))
        lp = _cut(lp.join(hop, "j").select("v", F.col("j2").alias("j"), F.least("m", "m2").alias("m")))
    loop_len = lp.groupBy("m").agg(F.count(F.lit(1)).alias("c"))
    loop_info = lp.select("v", "m").join(loop_len, "m")
    # Tails: walk to the first loop node, loop nodes acting as ends.
    tail_ptr = looping.select("v").join(with_link, "v").select("v", F.col("t").alias("j"),
                                                                 F.lit(1).cast("long").alias("d"))
    tail_ptr = tail_ptr.join(on_loop.select(F.col("v").alias("j"), F.lit(True).alias("stop")), "j", "left") \
        .select("v", "j", "d", F.coalesce("stop", F.lit(False)).alias("done"))
    tails = double(tail_ptr)
    off_loop = tails.join(on_loop, "v", "left_anti").select(
        "v", F.col("j").alias("entry"), F.col("d").alias("tail"))
    on_loop_rows = on_loop.select("v", F.col("v").alias("entry"), F.lit(0).cast("long").alias("tail"))
    entry = off_loop.unionByName(on_loop_rows).join(
        loop_info.select(F.col("v").alias("entry"), "c"), "entry")
    looped = entry.select(F.col("v").alias("node"), F.col("entry").alias("last"),
                          (F.col("tail") + F.col("c")).alias("steps"), F.lit(True).alias("in_loop"))
    return finished.unionByName(looped)


def walk_up(nodes: DataFrame, node: str, parent: str, label: str) -> DataFrame:
    """Walk each node up its parent links, recording the labels on the way.

    The walk stops at a node whose parent is NULL, whose parent is not a
    node, or whose parent is already on the path (the link into the repeat is
    not followed).  Returns ``node, root, depth, labels, in_loop`` where
    ``labels`` lists the labels from the node up to the root.  One round per
    level; the number of rounds is the depth of the deepest walk.
    """
    base = _cut(nodes.select(F.col(node).alias("id"), F.col(parent).alias("pid"),
                             F.col(label).alias("lab")))
    state = base.select(F.col("id").alias("start"), F.col("id").alias("cur"), "pid",
                        F.array("id").alias("ids"), F.array("lab").alias("labels"),
                        F.lit(0).alias("depth"))
    parents = base.select(F.col("id").alias("pid"), F.col("pid").alias("ppid"),
                          F.col("lab").alias("plab"), F.lit(True).alias("pknown"))
    done_parts = []
    while True:
        step = state.join(parents, "pid", "left") \
            .withColumn("pknown", F.coalesce("pknown", F.lit(False)))
        step = step.withColumn("repeat", F.col("pknown") & F.array_contains("ids", F.col("pid")))
        step = _cut(step.withColumn("moves", F.col("pknown") & ~F.col("repeat")))
        done_parts.append(step.filter(~F.col("moves")).select(
            F.col("start").alias("node"), F.col("cur").alias("root"), "depth", "labels",
            F.col("repeat").alias("in_loop")))
        state = _cut(step.filter("moves").select(
            "start", F.col("pid").alias("cur"), F.col("ppid").alias("pid"),
            F.concat("ids", F.array("pid")).alias("ids"),
            F.concat("labels", F.array("plab")).alias("labels"),
            (F.col("depth") + 1).alias("depth")))
        if state.limit(1).count() == 0:
            break
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    return out
