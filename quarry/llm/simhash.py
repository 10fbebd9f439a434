"""SimHash fingerprints of texts: 64 bits that differ little where the texts differ little."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
#: Shingles hashed at once, so that a very long text needs little memory beyond its own.
BLOCK = 1 << 16


def simhash(text: str | None, words: int) -> int:
    """Unsigned fingerprint of one text; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z in lower case. Each run of ``words``
    neighbouring words (or the whole text, if it has fewer) votes with the bits of its XXH64;
    a bit is set when over half of the votes set it.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    follows_gap = np.concatenate(([True], gap[:-1]))[:len(raw)]
    line = np.where(gap, 32, raw)[~(gap & follows_gap)].astype(np.uint8).tobytes().rstrip(b" ")
    if not line:
        return 0
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(line)]))
    if len(starts) > words:
        starts, ends = starts[:1 - words or None], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * votes > len(starts)))


def fingerprint(text: str | Column, words: int) -> Column:
    """``simhash`` of a text column, as a BIGINT with the same 64 bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return signed(text)
