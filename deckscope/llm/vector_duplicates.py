"""Near-duplicate vectors: exact threshold pairs by a cover tree and dual traversal.

Points of a cover tree are nested levels of centres whose radii halve from level to
level. Vectors go to their nearest leaf; traversal descends two nodes at once and drops
a pair as soon as the distance of its centres exceeds both covering radii plus the
largest distance that a link allows. What is left are pairs of leaves, compared in
blocks by matrix products in double precision. No link can be lost: the tree only
decides which comparisons are needless.

Equal vectors are one point with a count. Vectors that are null or zero or that hold null
or non-finite components link with nothing and keep their own component. Labels and other columns are not read.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.components import components
from deckscope.llm.storage import read_table, stored

COSINE = 0.95
LEAF = 2000
MAX_LEAVES = 4096


def unit(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, float)
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


class CoverTree:
    """Nested levels over leaf centres: level k's centres lie more than 2**(1-k) apart and cover the next level."""

    def __init__(self, leaves: np.ndarray):
        self.leaves = leaves
        apart = _distances(leaves, leaves)
        chosen, self.levels, radius = [0], [], 2.0
        while len(chosen) < len(leaves) and radius > 1e-6:
            near = apart[:, chosen].min(axis=1)
            while near.max() > radius:
                chosen.append(int(near.argmax()))
                near = np.minimum(near, apart[:, chosen[-1]])
            self.levels.append(list(chosen))
            radius /= 2
        self.levels.append(list(range(len(leaves))))
        self.apart = apart

    def close_leaves(self, radii: np.ndarray, reach: float) -> list[tuple[int, int]]:
        """Leaf pairs that may hold points within ``reach``; ``radii`` are the leaves' covering radii."""
        parents = [self.apart[np.ix_(below, above)].argmin(axis=1) for above, below in zip(self.levels, self.levels[1:])]
        cover = [radii]
        for above, below, parent in zip(self.levels[-2::-1], self.levels[:0:-1], parents[::-1]):
            wide = np.zeros(len(above))
            np.maximum.at(wide, parent, self.apart[below, np.array(above)[parent]] + cover[0])
            cover.insert(0, wide)
        a, b = np.triu_indices(len(self.levels[0]))
        for k, level in enumerate(self.levels):
            nodes = np.array(level)
            alive = self.apart[nodes[a], nodes[b]] <= cover[k][a] + cover[k][b] + reach + 1e-9
            a, b = a[alive], b[alive]
            if k < len(parents):
                pairs = np.zeros((len(nodes), len(nodes)), bool)
                pairs[a, b] = pairs[b, a] = True
                a, b = np.nonzero(np.triu(pairs[np.ix_(parents[k], parents[k])]))
        return list(zip(a.tolist(), b.tolist(), strict=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def _assign(vectors: DataFrame, leaves: np.ndarray) -> DataFrame:
    """Each vector's nearest leaf and its distance from there."""
    def nearest(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                away = _distances(unit(np.stack(part.column(2).to_numpy(zero_copy_only=False))), leaves)
                leaf = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(leaf.astype(np.int32)), pa.array(away[np.arange(len(leaf)), leaf])],
                    ["vec_id", "copies", "embedding", "leaf", "away"])

    return vectors.mapInArrow(nearest, "vec_id long, copies long, embedding array<double>, leaf int, away double")


def _as_block(frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"leaf": frame["leaf"].iloc[:1], "block": frame["block"].iloc[:1],
                         "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()],
                         "copies": [frame["copies"].to_numpy(np.int64).tobytes()],
                         "vectors": [np.stack(frame["embedding"].to_numpy()).astype(float).tobytes()]})


def link_block(a: np.ndarray, b: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, copies_a: np.ndarray,
               copies_b: np.ndarray, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links between two blocks, their number of links, and the smallest id each reaches within the blocks."""
    near = a @ b.T >= cosine
    if same:
        np.fill_diagonal(near, False)
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(rows, columns)]
    left, right = ids_a[rows], ids_b[columns]
    most = np.iinfo(np.int64).max
    while len(rows):
        new_left = np.minimum(left, np.where(near, right, most).min(axis=1))
        new_right = np.minimum(right, np.where(near, new_left[:, None], most).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    ids, links, roots = ids_a[rows], near @ copies_b[columns], left
    if not same:
        ids = np.concatenate([ids, ids_b[columns]])
        links, roots = np.concatenate([links, copies_a[rows] @ near]), np.concatenate([roots, right])
    return ids, links, roots


def _compare(pairs: DataFrame, cosine: float) -> DataFrame:
    """``vec_id``, ``links``, ``root`` for the linked vectors of each pair of blocks."""
    def compare(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = [batch.column(c)[i].as_py() for c in range(7)]
                ids_a, copies_a, ids_b, copies_b = (np.frombuffer(row[c], np.int64) for c in (0, 1, 3, 4))
                a, b = (unit(np.frombuffer(row[c]).reshape(n, -1)) for c, n in ((2, len(ids_a)), (5, len(ids_b))))
                found = link_block(a, b, ids_a, ids_b, copies_a, copies_b, row[6], cosine)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["vec_id", "links", "root"])

    return pairs.mapInArrow(compare, "vec_id long, links long, root long")


def usable(vector) -> F.Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    vector = F.col(vector)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(vectors: DataFrame, cosine: float = COSINE, leaf: int = LEAF) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every vector.

    Vectors of different length have no cosine; each length has a tree of its own.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    good = rows.where(usable("embedding"))
    lengths = good.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()
    linked = [_links_of_one_length(good.where(F.size("embedding") == r["n"]), cosine, leaf) for r in lengths]
    alone = vectors.select(F.col("vec_id").cast("long")).distinct()
    if not linked:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return alone.join(reduce(DataFrame.union, linked), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _links_of_one_length(good: DataFrame, cosine: float, leaf: int) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` of usable vectors that all have the same length.

    At most 4096 leaf centres are taken from the vectors by a hash of their id. They only
    shape the tree; every vector is assigned and compared.
    """
    spark = good.sparkSession
    good = good.withColumn("digest", F.md5(F.concat_ws(",", F.col("embedding").cast("array<string>"))))
    points = stored(good.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                                               F.any_value("embedding").alias("embedding")), "vector-points")
    leaves = min(MAX_LEAVES, math.ceil(points.count() / leaf))
    centres = unit(np.array([r["embedding"] for r in points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(leaves).collect()]))
    placed = stored(_assign(points.select("vec_id", "copies", "embedding"), centres), "vector-leaves")
    sizes = placed.groupBy("leaf").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()
    radii, blocks = np.zeros(leaves), {r["leaf"]: math.ceil(r["n"] / (2 * leaf)) for r in sizes}
    for r in sizes:
        radii[r["leaf"]] = r["radius"]
    split = spark.createDataFrame(list(blocks.items()), "leaf int, blocks int")
    packed = stored(placed.join(F.broadcast(split), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
                    .groupBy("leaf", "block").applyInPandas(_as_block, "leaf int, block int, ids binary, copies binary, vectors binary"),
                    "vector-blocks")
    close = spark.createDataFrame(CoverTree(centres).close_leaves(radii, math.sqrt(2 - 2 * cosine)), "leaf int, other int")
    a = packed.select("leaf", F.col("block").alias("block_a"), F.col("ids").alias("ids_a"), F.col("copies").alias("copies_a"), F.col("vectors").alias("a"))
    b = packed.select(F.col("leaf").alias("other"), F.col("block").alias("block_b"), F.col("ids").alias("ids_b"), F.col("copies").alias("copies_b"), F.col("vectors").alias("b"))
    same = (F.col("leaf") == F.col("other")) & (F.col("block_a") == F.col("block_b"))
    pairs = (close.join(a, "leaf").join(b, "other").where((F.col("leaf") != F.col("other")) | (F.col("block_a") <= F.col("block_b")))
             .select("ids_a", "copies_a", "a", "ids_b", "copies_b", "b", same.alias("same")))
    links = stored(_compare(pairs, cosine), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = (points.select("digest", "vec_id", "copies").join(counts, "vec_id", "left")
             .join(components(links.select("vec_id", "root")).withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return good.select("vec_id", "digest").join(named, "digest").select("vec_id", "n_links", "component_id")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_links(read_table(spark, data_dir, "embeddings"))
