"""Packing tokenised documents into sequences of a fixed length.

Documents become token ids and an end mark; only longer ones are cut. Pieces are
then dealt over islands, each of which evolves groupings of its own pieces: a
crossover injects whole well-filled sequences of one parent into another, drops
what now appears twice, and places the displaced pieces where they fit best.
After each epoch every island keeps its well-filled sequences. The others
migrate, still grouped, to fewer islands, until one island holds the rest. An
island's size is bounded, and only piece lengths move, never ids or text.

Null text counts as empty: the document is its end mark alone.
"""

from __future__ import annotations

import math
import os
import random
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deckscope.llm.byte_bpe import byte_symbols, default_vocabulary
from deckscope.llm.storage import read_table, stored

LENGTH = 4096
END_ID = 1
ISLAND_PIECES = 6000
MAX_REMEMBERED = 1_000_000


#: A word of Latin letters, which normalisation only puts in lower case, and one mark after it.
LATIN_WORD = re.compile(r"([A-Za-zªµºÀ-ÖØ-öø-ÿ]+)([.,]?)")
BYTE_TEXT = {chr(c): "".join(s for b in chr(c).encode() for s, at in byte_symbols().items() if at == b) for c in range(170, 256)}


class WordIds:
    """Token ids by blank-separated chunk; the vocabulary never joins text across a blank.

    Plain Latin words go straight to the vocabulary's merges, all else through the whole tokenizer.
    """

    def __init__(self, path: str):
        # Spark already runs one process for each core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.model, self.letters = self.tokenizer.model, str.maketrans(BYTE_TEXT)
        self.marks = {m: array("I", self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in ("", ".", ",")}

    def _merge(self, word: str) -> bytes:
        word = word.lower()
        return array("I", [t.id for t in self.model.tokenize(
            word if word.isascii() else word.translate(self.letters))]).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        for at in range(0, len(texts), 50):
            split = [text.split(" ") for text in texts[at:at + 50]]
            new = list(set().union(*split).difference(self.known))
            plain = [(c, m) for c in new if (m := LATIN_WORD.fullmatch(c))]
            self.known.update((c, self._merge(m[1]) + self.marks[m[2]]) for c, m in plain)
            other = [c for c in new if c not in self.known]
            found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
            self.known.update((c, array("I", e.ids).tobytes()) for c, e in zip(other, found, strict=True))
            for chunks in split:
                yield b"".join(map(self.known.__getitem__, chunks))


@lru_cache(1)
def load(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every piece of at most ``length`` tokens."""
    end = END_ID.to_bytes(4, "little")

    def cut(batches):
        words = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [(doc, p, p * length, (len(piece := ids[p * length * 4:(p + 1) * length * 4])) // 4, piece)
                        for doc, text in zip(part.column(0).to_pylist(), words.encode(
                            [t or "" for t in part.column(1).to_pylist()]), strict=True)
                        for ids in [text + end] for p in range(math.ceil(len(ids) / 4 / length))]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                            pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                        ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


Bins = list[list[int]]


def best_fit(sizes: list[int], items: list[int], bins: Bins, room: int) -> Bins:
    """Place ``items``, largest first, each into the sequence it fills best; open new ones as needed."""
    bins = [list(b) for b in bins]
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set while a sequence with r tokens left exists
    for k, b in enumerate(bins):
        if left := room - sum(sizes[i] for i in b):
            by_room.setdefault(left, []).append(k)
            open_rooms |= 1 << left
    for i in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[i]
        if fits := open_rooms >> size:
            left = size + (fits & -fits).bit_length() - 1
            k = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
            bins[k].append(i)
        else:
            left, k = room, len(bins)
            bins.append([i])
        if left := left - size:
            by_room.setdefault(left, []).append(k)
            open_rooms |= 1 << left
    return bins


def _filled(sizes: list[int], b: list[int]) -> int:
    return sum(sizes[i] for i in b)


def crossover(sizes: list[int], a: Bins, b: Bins, room: int, rng: random.Random) -> Bins:
    """``a`` with some of the best-filled sequences of ``b`` injected whole."""
    best = sorted(b, key=lambda x: -_filled(sizes, x))[:max(1, len(b) // 2)]
    injected = rng.sample(best, max(1, len(best) // 2))
    taken = {i for x in injected for i in x}
    whole = [x for x in a if taken.isdisjoint(x)]
    displaced = [i for x in a if not taken.isdisjoint(x) for i in x if i not in taken]
    # the emptiest sequences are opened as well, so that their pieces can fill gaps
    whole.sort(key=lambda x: -_filled(sizes, x))
    opened = len(whole) - len(whole) // 20
    displaced += [i for x in whole[opened:] for i in x]
    return best_fit(sizes, displaced, injected + whole[:opened], room)


def evolve(sizes: list[int], grouped: Bins, room: int, seed: int, population: int = 4, generations: int = 12) -> Bins:
    """A grouping of all pieces into few sequences, at least as good as plain best fit."""
    rng, items = random.Random(seed), list(range(len(sizes)))
    fewest = math.ceil(sum(sizes) / room)

    def worth(bins: Bins) -> tuple[int, int]:
        return len(bins), -sum(_filled(sizes, b) ** 2 for b in bins)

    people = [best_fit(sizes, items, [], room)]
    if grouped:
        people.append(grouped)
    while len(people) < population and len(min(people, key=len)) > fewest:
        some = set(rng.sample(items, len(items) // 3))
        people.append(best_fit(sizes, [i for i in items if i not in some], best_fit(sizes, list(some), [], room), room))
    for _ in range(generations):
        people.sort(key=worth)
        if len(people[0]) <= fewest or len(people) < 2:
            break
        a, b = rng.sample(people, 2)
        people[-1] = min(people[-1], crossover(sizes, a, b, room, rng), key=worth)
    return min(people, key=worth)


def _settler(length: int, epoch: int, last: bool):
    """Groups one island's pieces and marks its emptiest sequences as open, unless it is the last island."""
    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], kind="stable", ignore_index=True)
        sizes = frame["length"].tolist()
        migrated = frame["group"].notna().all()
        grouped = [list(g) for g in frame.groupby("group").indices.values()] if migrated else []
        bins = sorted(evolve(sizes, grouped, length, seed=epoch), key=lambda b: -_filled(sizes, b))
        keep = len(bins) if last else len(bins) - math.ceil(len(bins) / 50)
        order = np.array([i for b in bins for i in b])
        in_order = frame["length"].to_numpy()[order]
        counts = np.array([len(b) for b in bins])
        number = np.repeat(np.arange(len(bins)), counts)
        before = np.cumsum(in_order) - in_order
        island = int(frame["island"].iloc[0])
        out = frame.drop(columns="island").iloc[order].reset_index(drop=True)
        # full sequences count from 0 up; each island of each epoch has a range of its own below
        out["sequence_id"] = -1 - ((((epoch << 33) | island) << 20) + number)
        out["offset"] = before - np.repeat(before[np.cumsum(counts) - counts], counts)
        out["open"] = number >= keep
        out["group"] = out["sequence_id"]
        return out

    return settle


def pack(pieces: DataFrame, length: int = LENGTH, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Needs ``doc_id``, ``piece`` and ``length``."""
    columns = pieces.columns
    full = pieces.where(F.col("length") == length)
    done = [full.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})]
    rest = pieces.where(F.col("length") < length).withColumns(
        {"group": F.lit(None).cast("long"), "mix": F.xxhash64("doc_id", "piece")})
    epoch, schema = 0, None
    while True:
        count = rest.count()
        islands = max(1, math.ceil(count / island_pieces))
        last = islands == 1
        schema = schema or ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + (
            ", sequence_id long, `offset` long, open boolean")

        # pieces of one group travel together
        key = F.xxhash64(F.coalesce("group", "mix"))
        settled = stored(rest.withColumn("island", F.pmod(key, F.lit(islands))).groupBy("island")
                         .applyInPandas(_settler(length, epoch, last), schema), "packed-sequences")
        done.append(settled.where("not open").select(*columns, "sequence_id", "offset"))
        if last:
            break
        rest = settled.where("open").select(*columns, "group", "mix")
        epoch += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    pieces = token_pieces(docs, vocabulary)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary or default_vocabulary("word_bpe_49k.json"))
