"""The prefix trie of conversations, with totals for every subtree by parallel tree contraction.

Conversations that begin with the same turns share the way from the root: a node is a
distinct sequence of first turns. What a cache of common beginnings saves, for instance, is
a total over a subtree.

Walking up from the leaves level by level would take as many joins as the longest
conversation has turns. Contraction alternates two steps on a tree that shrinks by half or
more each time:

* compress: a chain of nodes with one child each is joined to its end, by links that double
  their reach in every join;
* rake: leaves hand their totals to their parents and go.

A node taken out by the first step remembers the end of its chain and what lies between.
Once all are gone, nodes are put back in reverse order, and each total is the remembered
part plus the total of the chain's end.

A null role or text counts as empty. Turns are ordered by ``turn``, nulls first, and ties by
their content; all rows count, repeated ones too. The members that end at a node are hashed
in order, one by one, so any number of them takes constant memory.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckscope.llm.storage import stored

#: Parents with this share of all nodes as children are few: at most its inverse.
CROWDED = 1 / 1000
NOBODY = sha256(b"").hexdigest()
WORD = r"[^\x20\x09-\x0D]+"


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``key``, ``parent_key``, ``words``, ``ends``: each beginning of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; ``conversations`` has each
    ``conv_id`` once, also those without turns. A key mixes 128 bits of every turn with its
    place, so texts do not travel. ``ends`` marks whole conversations.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn", content.alias("content"),
                        F.regexp_count(text, F.lit(WORD)).alias("words"))
    roots = conversations.select(F.col("conv_id").cast("long"), F.lit(0).alias("kind"), F.lit(0).alias("words"))
    order = Window.partitionBy("conv_id").orderBy("kind", "turn", "content")
    placed = rows.unionByName(roots, allowMissingColumns=True).select(
        "*", (F.row_number().over(order) - 1).cast("long").alias("depth"), F.lead("kind").over(order).isNull().alias("ends"))

    def own(seed: int) -> Column:
        return F.when(F.col("kind") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(seed), "content", "depth"))

    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumns({"a": own(1), "b": own(2)}).withColumns(
        {f"key_{c}": F.bit_xor(c).over(so_far) for c in "ab"})
    parent = F.struct(*[F.col(f"key_{c}").bitwiseXOR(F.col(c)).alias(c) for c in "ab"])
    return keyed.select("conv_id", "depth", F.struct(F.col("key_a").alias("a"), F.col("key_b").alias("b")).alias("key"),
                        F.when(F.col("kind") == 1, parent).alias("parent_key"), "words", "ends")


def _plus(*sums: Column | str) -> Column:
    """Totals are (leaves, saved) structs, which add up part by part; null adds nothing."""
    parts = [F.col(s) if isinstance(s, str) else s for s in sums]
    return F.struct(*[reduce(Column.__add__, [F.coalesce(p[name], F.lit(0).cast("long")) for p in parts]).alias(name)
                      for name in ("leaves", "saved")])


def _compress(alive: DataFrame) -> DataFrame:
    """``key``, ``end``, ``between``, and the ``parent``, ``above`` and ``depth`` of every node with one child.

    ``end`` is the first node below that has no child or several.
    """
    links = stored(alive.where("children = 1").select(
        "key", "parent", "above", "depth", F.col("child.key").alias("end"), _plus("total", "child.above").alias("between"), F.lit(True).alias("moved")),
        "trie-chains")
    while not links.where("moved").isEmpty():
        ahead = links.select(F.col("key").alias("end"), F.col("end").alias("further"), F.col("between").alias("more"))
        links = stored(links.join(ahead, "end", "left").select(
            "key", "parent", "above", "depth", F.coalesce("further", "end").alias("end"), _plus("between", "more").alias("between"),
            F.col("further").isNotNull().alias("moved")), "trie-chains")
    return links


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``key``, ``total`` from ``key``, ``parent``, ``depth`` and each node's own part of the ``total``.

    ``above`` is what compressed nodes hold between a node and its present parent.
    """
    nothing = F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    alive = nodes.select("key", "parent", "depth", "total", nothing.alias("above"))
    done, chains = [], []
    while True:
        below = alive.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(
            F.count("*").alias("children"), F.min(F.struct("key", "above")).alias("child"))
        alive = stored(alive.join(below, "key", "left"), "trie-nodes")
        if alive.isEmpty():
            break
        links = _compress(alive)
        chains.append(links.select("key", "end", "between"))
        # the top of each chain gives its end a new parent
        tops = links.groupBy(F.col("end").alias("key")).agg(F.min_by(F.struct("parent", _plus("above", "between").alias("above")), "depth").alias("top"))
        rest = stored(alive.where("children is null or children > 1").join(tops, "key", "left").select(
            "key", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"), "depth", "total",
            F.coalesce("top.above", "above").alias("above"), "children"), "trie-branches")
        leaves = rest.where("children is null")
        done.append(leaves.select("key", "total"))
        given = leaves.withColumn("gift", _plus("total", "above")).groupBy(F.col("parent").alias("key")).agg(
            F.struct(F.sum("gift.leaves").alias("leaves"), F.sum("gift.saved").alias("saved")).alias("gift"))
        alive = rest.where("children is not null").join(given, "key", "left").select(
            "key", "parent", "depth", _plus("total", "gift").alias("total"), "above")
    totals = reduce(DataFrame.union, done) if done else nodes.select("key", "total")
    for links in reversed(chains):
        ends = totals.select(F.col("key").alias("end"), "total")
        totals = stored(totals.union(links.join(ends, "end").select("key", _plus("between", "total").alias("total"))), "trie-totals")
    return totals


def _ending_members(rows: DataFrame) -> DataFrame:
    """``key``, ``ends_sha256``: the ascending ids of the conversations that end at each node, hashed."""
    def read(batches):
        now, state = None, None
        for batch in batches:
            keys, digests = [], []
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == now:
                    state.update(b",")
                else:
                    if state:
                        keys.append(now)
                        digests.append(state.hexdigest())
                    now, state = (a, b), sha256()
                state.update(b"%d" % conv)
            yield result(keys, digests)
        if state:
            yield result([now], [state.hexdigest()])

    def result(keys, digests):
        return pa.RecordBatch.from_arrays([pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)] + [pa.array(digests, pa.string())],
                                          ["a", "b", "ends_sha256"])

    ends = rows.where("ends").select("key.a", "key.b", "conv_id")
    return (ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(read, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("key"), "ends_sha256"))


def _with_parent_names(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``. Parents with very many children are few and go to every task."""
    names = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(names.where(F.col("n_children") > CROWDED * nodes.count()).drop("n_children"))
    below = nodes.where("parent is not null")
    return reduce(DataFrame.unionByName, [
        nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")),
        below.join(crowded, "parent"), below.join(crowded, "parent", "left_anti").join(names.drop("n_children"), "parent")])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node: its smallest member and ``depth``, its parent's, counts, and totals of its subtree.

    ``n_convs`` members begin with the node's turns. ``n_leaves`` counts childless nodes
    below or at it; ``saved_tokens`` adds up, over the same nodes, the words of the last turn
    times the members beyond the first. No conversation, no node.
    """
    rows = stored(prefixes(turns, conversations), "conversation-prefixes")
    nodes = rows.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
                                    F.min("parent_key").alias("parent"), F.max("words").alias("words"))
    children = rows.where("parent_key is not null").select("key", "parent_key").distinct().groupBy(F.col("parent_key").alias("key")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "trie")
    own = F.struct((F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = subtree_totals(nodes.select("key", "parent", "depth", own.alias("total")))
    return (_with_parent_names(nodes).join(totals, "key").join(_ending_members(rows), "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("total.leaves").alias("n_leaves"),
                    F.col("total.saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")))
