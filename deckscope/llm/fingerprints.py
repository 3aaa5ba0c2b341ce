"""Document fingerprints that can be added and subtracted.

A text is cut into its paragraphs and these at clause marks. Each piece is hashed to a wide
vector of +w and -w, where w grows with the root of its length, and the fingerprint is the
sum of these vectors, each lane modulo 2**16. So:

* equal texts have equal fingerprints, in whatever order their pieces stand;
* inserting or deleting text adds or subtracts its fingerprint (``combine``), without the
  rest of the document, as long as the cut falls between pieces;
* the difference of two fingerprints is as large as the text that only one of them has,
  which gives their ``likeness``: about the share of common text, with an error of some
  0.06.

Null text counts as empty; an empty text has the fingerprint of zeros. Each row is judged
by itself, so repeated rows give repeated results. Texts of any length are read whole.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANES = 256
#: Up to and including the marks that end a clause or a paragraph; text without marks is cut every 120 bytes.
PIECE = re.compile(rb"[^\n.,;:!?]{0,120}[\n.,;:!?]*")
_AT_ONCE = 4096


def fingerprint(text: bytes) -> np.ndarray:
    """The fingerprint of a text in UTF-8, as unsigned 16-bit lanes."""
    total = np.zeros(LANES, np.int64)
    counts = list(Counter(PIECE.findall(text)).items())
    for start in range(0, len(counts), _AT_ONCE):
        part = [c for c in counts[start:start + _AT_ONCE] if c[0]]
        digests = b"".join([blake2b(piece, digest_size=LANES // 8).digest() for piece, _ in part])
        signs = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, LANES)
        weights = np.array([n * round(len(piece) ** 0.5) for piece, n in part], np.float64)
        # a bit b stands for the sign 2b - 1
        total += (2 * (weights @ signs) - weights.sum()).astype(np.int64)
    return total.astype(np.uint16)


def combine(one: np.ndarray, other: np.ndarray, delete: bool = False) -> np.ndarray:
    """The fingerprint of ``one`` after the text of ``other`` is inserted or deleted."""
    return one - other if delete else one + other


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 for nothing in common to 1 for equal pieces; two empty texts are alike."""
    a, b, apart = (v.view(np.int16).astype(float) for v in (one, other, one - other))
    size = a @ a + b @ b
    return float(np.clip(1 - (apart @ apart) / size, 0, 1)) if size else 1.0


def write(lanes: np.ndarray) -> str:
    return b64encode(lanes.astype("<u2").tobytes()).decode()


def read(text: str) -> np.ndarray:
    return np.frombuffer(b64decode(text), "<u2").astype(np.uint16)


def _added(df: DataFrame, columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([*df.schema.fields, *[T.StructField(*c) for c in columns.items()]])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` added as ``name``, which must be new."""
    def judge(batches):
        for batch in batches:
            # a text's bytes are read where Arrow keeps them
            found = [write(fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"")) for t in batch.column(text)]
            yield batch.append_column(name, pa.array(found, pa.string()))

    return docs.mapInArrow(judge, _added(docs, {name: T.StringType()}))


def with_likeness(pairs: DataFrame, **compared: tuple[str, str]) -> DataFrame:
    """``pairs`` with the likeness of two fingerprint columns under each given name; null where one is null."""
    def judge(batches):
        for batch in batches:
            for name, columns in compared.items():
                both = zip(*(batch.column(c).to_pylist() for c in columns), strict=True)
                found = [None if a is None or b is None else likeness(read(a), read(b)) for a, b in both]
                batch = batch.append_column(name, pa.array(found, pa.float64()))
            yield batch

    return pairs.mapInArrow(judge, _added(pairs, dict.fromkeys(compared, T.DoubleType())))
