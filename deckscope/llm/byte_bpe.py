"""Byte-level BPE as a streaming transducer, and its inverse.

An encoder reads bytes and keeps, for each prefix, only the last token of that
prefix's encoding. That is enough: a sequence is an encoding exactly when each
neighbouring pair of tokens is the encoding of its own bytes. A token that every
still open prefix shares can no longer change and is emitted. The open prefixes
reach back by the length of the longest token, which is the lookahead that the
merge list needs, so memory stays constant however long an unbroken run is.

Null text counts as empty and encodes to no ids. Special tokens written in a
text become their own ids. Other columns are dropped.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.storage import read_table

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A piece never has white space after another character, so texts can be cut here.
CUT = regex.compile(r"(?<=\S)(?=\s)")
WINDOW = 1 << 16
MAX_REMEMBERED = 400_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Remembered(dict):
    """Results by key; starts afresh when full, so memory is bounded."""

    def __init__(self, compute, most: int = MAX_REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.compute(key)
        return value


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        as_bytes = {t: bytes(symbols[c] for c in t) for t in spec["model"]["vocab"] if all(c in symbols for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes[t]: i for t, i in spec["model"]["vocab"].items() if t in as_bytes and t not in self.special}
        self.ranks = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = (as_bytes[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.ranks[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.token = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = max(map(len, self.ids))
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                   if self.special else "(?!)")
        self.whole = {t: self.merged(t) == [i] for t, i in self.ids.items()}
        self.follows = Remembered(lambda pair: self.merged(self.token[pair[0]] + self.token[pair[1]]) == [*pair])
        self.last_of = Remembered(self._last)
        self.piece_ids = Remembered(lambda piece: np.array(self.piece(piece.encode()), "<u4").tobytes())

    def merged(self, text: bytes) -> list[int]:
        """The merge list applied step by step; only for one or two tokens' bytes."""
        out = [self.ids[text[i:i + 1]] for i in range(len(text))]
        while len(out) > 1:
            best = min((self.ranks.get(p, (1 << 60, 0)) + (i,) for i, p in enumerate(pairwise(out))))
            if best[0] == 1 << 60:
                break
            out[best[2]:best[2] + 2] = [best[1]]
        return out

    def _last(self, prefix: bytes) -> int:
        """The last token of the encoding of ``prefix``."""
        for start in range(len(prefix)):
            if (i := self.ids.get(prefix[start:])) is not None and (
                    self.whole[prefix] if start == 0 else self.follows[self.last_of[prefix[:start]], i]):
                return i
        raise ValueError("the vocabulary lacks a single byte")

    def piece(self, text: bytes) -> list[int]:
        """Ids of one piece. Short pieces share the prefixes met before; long ones are streamed."""
        if len(text) > self.lookahead:
            return list(self.stream(text))
        out = []
        while text:
            out.append(self.last_of[text])
            text = text[:-len(self.token[out[-1]])]
        return out[::-1]

    def stream(self, text: bytes) -> Iterator[int]:
        """Ids of one piece, each as soon as no later byte can change it."""
        ids, token, whole, follows, reach = self.ids, self.token, self.whole, self.follows, self.lookahead
        last: list[int] = [-1]  # last[i - base]: last token of the encoding of text[:i]
        base = sent = 0
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - reach), end):
                part = text[start:end]
                if (i := ids.get(part)) is not None and (
                        whole[part] if start == 0 else start >= sent and follows[last[start - base], i]):
                    last.append(i)
                    break
            if end - sent >= 8 * reach:
                # every later token starts at one of the open prefixes; what all of them share is final
                chains = [self._back(last, base, sent, at) for at in range(end - reach + 1, end + 1)]
                shared = 0
                while all(shared < len(c) - 1 for c in chains) and len({c[shared] for c in chains}) == 1:
                    shared += 1
                for place, i in chains[0][:shared]:
                    yield i
                    sent = place
                keep = max(sent, base)
                del last[:keep - base]
                base = keep
        yield from (i for _, i in self._back(last, base, sent, len(text)))

    def _back(self, last: list[int], base: int, sent: int, at: int) -> list[tuple[int, int]]:
        """End and id of each token between what was sent and ``at``."""
        out = []
        while at > sent:
            i = last[at - base]
            out.append((at, i))
            at -= len(self.token[i])
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        out = []
        for part in self.parts.split(text):
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            at = 0
            while at < len(part):
                cut = CUT.search(part, at + WINDOW)
                end = cut.start() if cut else len(part)
                out.append(b"".join(map(self.piece_ids.__getitem__, PIECES.findall(part, at, end) if end == len(part)
                                        else PIECES.findall(part[at:end]))))
                at = end
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of the ids, window by window; an unfinished character waits for its next byte."""
        reader, token, out = codecs.getincrementaldecoder("utf-8")("replace"), self.token, []
        numbers = np.frombuffer(ids, "<u4")
        for at in range(0, len(numbers), WINDOW):
            out.append(reader.decode(b"".join(map(token.__getitem__, numbers[at:at + WINDOW].tolist()))))
        return "".join([*out, reader.decode(b"", True)])


@lru_cache(1)
def load(path: str) -> ByteBpe:
    """One vocabulary for each Python process."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids``: the whole text as little-endian unsigned 32-bit ids."""
    def encode(batches):
        bpe = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([bpe.encode(t or "") for t in part.column(1).to_pylist()], pa.binary())],
                    ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; null ids give empty text."""
    def decode(batches):
        bpe = load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.array([bpe.decode(i or b"") for i in part.column(1).to_pylist()], pa.string())],
                    ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    path = vocabulary or default_vocabulary("byte_bpe_50k.json")
    both = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), path), path)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def default_vocabulary(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)
