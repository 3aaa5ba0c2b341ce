"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch keeps the two smallest of a text's occurrence-labelled five-word shingles
under one hash order, in the order they have in the text; each text has twelve
sketches. Texts that share a sketch are candidates. Similarity is the longest common
subsequence of the two shingle sequences over all shingles of both, so moved text
counts less than kept text; 0.8 or more makes a link. Classes are the connected
components of the links.

Equal texts are one candidate. The texts that share a sketch are compared with one of them,
their leader: the text with the most company, which among edited copies is the original.
What a text has beyond its leader is sketched again. Texts that share such a sketch, say
copies of one revised version, or texts that have more in common than a quoted passage,
form the next groups, and so on until no group holds texts of different classes. A group
of any size thus costs one comparison for each of its texts; only groups of a few texts are
compared pair by pair.

Null text counts as empty. Texts of fewer than five words are only duplicates of equal
texts. Repeated rows of a ``doc_id`` are classified row by row, and one of them is kept.
Rows without a ``doc_id`` belong to no class and are all kept.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.components import components, star_links
from deckscope.llm.id_filter import split_by_ids
from deckscope.llm.storage import read_table, stored
from deckscope.llm.words import SHINGLE, labelled, mix, shingles, word_hashes

SKETCHES = 12
SIMILARITY = 0.8
#: After the first comparisons, groups of up to so many texts are compared pair by pair.
FEW = 64
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (2, SKETCHES), dtype=np.uint64)


def sequence(text: bytes) -> np.ndarray:
    """Occurrence-labelled shingles of a text, in text order."""
    return labelled(shingles(word_hashes(text)[0]))


def order_sketches(values: np.ndarray) -> np.ndarray:
    """Twelve sketches of labelled shingles in text order; none where there are no shingles."""
    if not len(values):
        return np.zeros(0, np.int64)
    picks = np.zeros((SKETCHES, 2), np.uint64)
    for k in range(SKETCHES):
        ranked = (values ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1))
        a = int(ranked.argmin())
        ranked[a] = np.uint64(0xFFFFFFFFFFFFFFFF)
        b = int(ranked.argmin())
        picks[k] = values[min(a, b)], values[max(a, b)]
    return mix(picks[:, 0] * np.uint64(3) + mix(picks[:, 1] + _SEEDS[0])).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Common subsequence over union of two labelled shingle sequences, or 0 where it is below ``least``.

    An alignment that reaches ``least`` leaves few shingles unmatched, and no match lies
    farther off the diagonal than that number: the band.
    """
    total = len(a) + len(b)
    need = least / (1 + least) * total - 1e-9
    if not total or min(len(a), len(b)) < need:
        return 0.0
    _, ia, ib = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(ia - ib) <= total - 2 * need
    ia, ib = ia[near], ib[near]
    if len(ia) < need:
        return 0.0
    ib = ib[np.argsort(ia)]
    if (np.diff(ib) > 0).all():
        common = len(ib)
    else:
        tails: list[int] = []
        for x in ib.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        common = len(tails)
    return common / (total - common) if common >= need else 0.0


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``sketches`` of every whole text."""
    def sketch(batches):
        for batch in batches:
            found = [order_sketches(sequence(t.as_buffer().to_pybytes())) for t in batch.column(2)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate([*found, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc_id", "digest", "sketches"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5(text)).alias("digest"), text.alias("text")).mapInArrow(
        sketch, "doc_id long, digest binary, sketches array<long>")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of ``doc`` and ``leader``: whether they are ``alike``, and ``sketches`` of what ``doc`` has beyond its leader.

    Only pairs marked ``more`` get sketches, as the others have no third text to meet.
    """
    def align(batches):
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            alike, sketches = [], []
            for more, text, leader in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
                own, other = sequence(text.as_buffer().to_pybytes()), leader.as_buffer().to_pybytes()
                if other not in known:
                    if len(known) >= 64:
                        known.clear()
                    known[other] = sequence(other)
                alike.append(similarity(own, known[other]) > 0)
                sketches.append(order_sketches(own[~np.isin(own, known[other])]) if more else own[:0].view(np.int64))
            ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
            values = np.concatenate([*sketches, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(alike, pa.bool_()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc", "leader", "alike", "sketches"])

    both = (pairs.join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .join(texts.select(F.col("doc_id").alias("doc"), "text"), "doc"))
    return both.select("doc", "leader", "more", "text", "leader_text").mapInArrow(
        align, "doc long, leader long, alike boolean, sketches array<long>")


def group_pairs(members: DataFrame, few: int = 2) -> DataFrame:
    """``doc``, ``leader``, ``more``: pairs to compare in the groups of ``members`` (``key``, ``doc``, ``class``).

    In a group of more than ``few`` texts, each text is paired with the leader. Smaller groups
    give their pairs of different classes, and those whose texts are of one class are settled.
    """
    groups = members.groupBy("key").agg(F.count("*").alias("company"), F.min("class").alias("low"), F.max("class").alias("high")).where(
        "low < high").select("key", "company")
    members = members.join(groups, "key")
    rank = members.groupBy("doc").agg(F.sum("company").alias("rank"))
    members = stored(members.join(rank, "doc"), "sketch-groups")
    large, small = members.where(F.col("company") > few), members.where(F.col("company") <= few)
    leaders = large.groupBy("key").agg(F.max_by("doc", F.struct("rank", -F.col("doc"))).alias("leader"))
    led = large.join(leaders, "key").where("doc <> leader").select("doc", "leader", F.lit(True).alias("more"))
    other = small.select("key", F.col("doc").alias("leader"), F.col("class").alias("other"))
    both = small.join(other, "key").where("doc > leader and class <> other").select("doc", "leader", F.lit(False).alias("more"))
    return led.union(both).groupBy("doc", "leader").agg(F.max("more").alias("more"))


def _texts_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("doc", "leader")).alias("doc_id")).distinct()


def link_texts(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """``node``, ``component`` of the different texts that are similar to another one."""
    members = representatives.select(F.explode("sketches").alias("key"), F.col("doc_id").alias("doc"), F.col("doc_id").alias("class")).distinct()
    pairs = stored(group_pairs(members), "text-pairs")
    wanted = _texts_of(pairs)
    may, _ = split_by_ids(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")), "doc_id", wanted)
    texts = stored(may.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")), "candidate-texts")
    done = links = None
    while True:
        compared = stored(compare(pairs, texts.join(_texts_of(pairs), "doc_id", "left_semi")), "compared-texts")
        found = compared.where("alike").select("doc", "leader")
        # one pass settles nearly all groups of one class; the others only cost comparisons
        links = stored(star_links(found if links is None else found.union(links)), "text-links")
        classes = links.groupBy("u").agg(F.min("v").alias("class"))
        led = pairs.where("more").select("doc", "leader")
        done = led if done is None else done.union(led)
        members = (compared.select(F.explode("sketches").alias("key"), "doc").distinct().join(classes, F.col("doc") == F.col("u"), "left")
                   .select("key", "doc", F.coalesce("class", "doc").alias("class")))
        pairs = stored(group_pairs(members, FEW).join(done, ["doc", "leader"], "left_anti"), "text-pairs")
        if pairs.isEmpty():
            return components(links)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest ``doc_id`` of the class) and ``kept`` for every document."""
    sketches = stored(sketch_documents(docs), "document-sketches")
    copies = sketches.where("doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "sketches")).alias("first"))
    representatives = stored(copies.select("digest", "first.doc_id", "first.sketches"), "different-texts")
    classes = link_texts(docs, representatives)
    named = (representatives.select("digest", "doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "doc_id").alias("class_id")))
    return (sketches.select("doc_id", "digest").join(named, "digest", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each class, with all its columns; one row where its ``doc_id`` repeats."""
    marked = stored(near_duplicate_classes(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("_marked_id"))
                    .agg(F.count_if("kept").alias("_kept")).where("_kept <> 1"), "dropped-documents")
    may, others = split_by_ids(docs, "doc_id", marked.select("_marked_id"))
    same = may["doc_id"] == F.col("_marked_id")
    out = others.unionByName(may.join(marked, same, "left_anti"))
    repeated = marked.where("_kept > 1")
    if repeated.isEmpty():
        return out
    return out.unionByName(may.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
