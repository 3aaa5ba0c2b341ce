"""Ranked lexical search: the best documents for each query, by the Best Position Algorithm.

A document's score for a query is the sum of one impact per term. For each query the
documents of a block are listed once per term, by falling impact. The lists are read from
the top, side by side; a document met in one list is looked up in all others at once, which
gives its whole score and marks its place in every list. The best position of a list is the
end of its unbroken run of marked places. A document not met yet stands below the best
position in every list, so it cannot score more than the impacts there add up to. Reading
stops when that sum is strictly below the score of the last document to return, so ties
are never lost.

Blocks of documents are searched by themselves, within the tasks that hold them; the best
of each task then compete in Spark. A task goes on with the best scores of its earlier
blocks, which end later searches sooner. Queries are taken in groups, so that any number of
them can be asked.

Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z are
lower-cased. Null texts have no terms. Rows of queries that share an ``item_id`` are one
query. Repeated document rows are ranked each by itself.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckscope.llm.storage import read_table, stored

TOP = 10
#: Queries asked in one pass over the documents, and documents searched as one block.
QUERIES_AT_ONCE, BLOCK = 1000, 4096
_GAPS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<long>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order, repeats included."""
    return text.translate(_GAPS).split()


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """POSTINGS rows: how often each document holds each term of ``vocabulary``, and all its terms counted."""
    def read(batches):
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                found = Counter(terms_of(text.as_buffer().to_pybytes()))
                lengths.append(found.total())
                known = found.keys() & vocabulary.keys()
                terms += [vocabulary[t] for t in known]
                counts += [found[t] for t in known]
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(read, POSTINGS)


class ImpactLists:
    """The documents of a block by term, each list in order of falling impact."""

    def __init__(self, block: pa.RecordBatch, weights: np.ndarray, documents: int, terms: int):
        self.ids = block.column(0).to_numpy()
        lengths = block.column(1).to_numpy()
        norms = 10 + 90 * lengths * documents // max(terms, 1)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(block.column(2).offsets.to_numpy()))
        term, count = (block.column(i).flatten().to_numpy() for i in (2, 3))
        impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * norms[doc]))
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def search(self, query: list[int], best: list[tuple[int, int]], top: int) -> None:
        """Bring ``best``, a heap of (score, -doc_id), up to date with this block."""
        lists = [slice(self.starts[t], self.starts[t + 1]) for t in query if self.starts[t] < self.starts[t + 1]]
        if not lists:
            return
        longest = max(s.stop - s.start for s in lists)
        # place of each document in each list; the place after the last one stands for its absence
        places = np.full((len(lists), len(self.ids)), longest, np.int32)
        impacts = np.zeros((len(lists), longest + 1), np.int64)
        for i, s in enumerate(lists):
            places[i, self.doc[s]] = np.arange(s.stop - s.start)
            impacts[i, :s.stop - s.start] = self.impact[s]
        marked = np.zeros(impacts.shape, bool)
        rows, met = np.arange(len(lists))[:, None], np.zeros(len(self.ids), bool)
        depth, step = 0, 8
        while depth < longest:
            new = np.unique(np.concatenate([self.doc[s][depth:depth + step] for s in lists]))
            new = new[~met[new]]
            met[new] = True
            at = places[:, new]
            marked[rows, at] = True
            marked[:, longest] = False
            scores = impacts[rows, at].sum(axis=0)
            if len(best) == top:
                hopeful = scores >= best[0][0]
                new, scores = new[hopeful], scores[hopeful]
            for score, doc in zip(scores.tolist(), self.ids[new].tolist(), strict=True):
                if score > 0:
                    (heapq.heappush if len(best) < top else heapq.heappushpop)(best, (score, -doc))
            depth, step = depth + step, 2 * step
            # what follows the unbroken run bounds every document not met yet
            bound = int(impacts[rows[:, 0], marked.argmin(axis=1)].sum())
            if len(best) == top and bound < best[0][0]:
                return


def search_index(index: DataFrame, queries: list[list[int]], weights: np.ndarray, documents: int, terms: int, top: int) -> DataFrame:
    """``query``, ``doc_id``, ``score``: at least the ``top`` best documents of each query, by its place in ``queries``."""
    def search(batches):
        found: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                # copied, so that lists start at their own offsets
                block = pa.RecordBatch.from_struct_array(batch.slice(start, BLOCK).to_struct_array().take(
                    pa.array(range(min(BLOCK, batch.num_rows - start)))))
                lists = ImpactLists(block, weights, documents, terms)
                for query, best in zip(queries, found, strict=True):
                    lists.search(query, best, top)
        rows = [(i, -doc, score) for i, best in enumerate(found) for score, doc in best]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query long, doc_id long, score long")


def _groups(items: DataFrame) -> Iterator[list]:
    """Queries in groups, each with the bytes of its texts."""
    texts = items.groupBy("item_id").agg(F.collect_list(F.col("text").cast("binary")).alias("texts"))
    rows = stored(texts, "search-queries").toLocalIterator()
    while group := list(islice(rows, QUERIES_AT_ONCE)):
        yield group


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``top`` best documents of each item, ties by ascending doc_id.

    Documents that share no term with an item are not listed.
    """
    spark, parts = docs.sparkSession, []
    item_type = items.schema["item_id"].dataType
    for group in _groups(items):
        asked = [sorted({t for text in r.texts for t in terms_of(bytes(text))}) for r in group]
        vocabulary = {t: i for i, t in enumerate(sorted({t for terms in asked for t in terms}))}
        index = stored(index_documents(docs, vocabulary), "search-index")
        documents, terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        found = search_index(index, [[vocabulary[t] for t in terms] for terms in asked], weights, documents, terms, top)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(group)], "query long, item_id long")
        parts.append(found.join(F.broadcast(names), "query").select(F.col("item_id").cast(item_type), "doc_id", "score"))
    if not parts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
