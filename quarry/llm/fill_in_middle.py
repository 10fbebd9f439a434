"""Fill-in-the-middle training texts: the middle of a text moves behind what surrounds it.

A text is cut twice between tokens. The three pieces get their sentinels in one bytearray, still in
order, and then the pieces change places within it: two neighbours are exchanged by reversing each
and then both together, which needs no second copy of the text. The same rotation takes a written
text back, so it can be restored exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Bytes that are exchanged at once while a piece is reversed.
BLOCK = 1 << 16
#: White space, by byte.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
CONTINUED = bytes(range(0x80, 0xC0))

Transformed = tuple[bytes, int, str, int | None, int | None]


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or what white space is left
    at the end of the text."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def _reverse(piece: np.ndarray) -> None:
    start, end = 0, len(piece)
    while end - start > 1:
        step = min(BLOCK, (end - start) // 2)
        first = piece[start:start + step].copy()
        piece[start:start + step] = piece[end - step:end][::-1]
        piece[end - step:end] = first[::-1]
        start, end = start + step, end - step


def exchange(text: bytearray, start: int, border: int, end: int) -> None:
    """Let the neighbours ``start:border`` and ``border:end`` of a text change places."""
    whole = np.frombuffer(text, np.uint8)
    for a, b in ((start, border), (border, end), (start, end)):
        _reverse(whole[a:b])


def write(text: bytes, cuts: tuple[int, int], form: str) -> bytes:
    """The text with its middle, from cut to cut, at the end: ``psm`` begins with the prefix and
    ``spm`` with the suffix."""
    out = bytearray(text)
    for place, sentinel in ((cuts[1], SUFFIX), (cuts[0], MIDDLE), (0, PREFIX)):
        out[place:place] = sentinel
    middle, suffix = cuts[0] + len(PREFIX), cuts[1] + len(PREFIX) + len(MIDDLE)
    exchange(out, middle if form == "psm" else 0, suffix, len(out))
    return bytes(out)


def read_back(written: bytes, form: str) -> bytes:
    """The text that ``write`` took."""
    if form == "plain":
        return written
    out = bytearray(written)
    if form == "psm":
        start = out.index(SUFFIX)
        border = out.index(MIDDLE, start)
    else:
        start, border = 0, out.index(PREFIX)
    exchange(out, start, border, len(out))
    # From the last sentinel to the first, as each one gone moves what follows it.
    suffix = len(out) - (border - start)
    for place in (suffix, out.index(MIDDLE), 0):
        del out[place:place + len(PREFIX)]
    return bytes(out)


def transform(text: bytes, key: str, seed: int = 42, rate: int = 50,
              suffix_first: int = 80) -> Transformed:
    """The text as written for training, its number of tokens, the form, and the characters of its
    prefix and middle.

    Cuts and form follow from the SHA-256 of ``seed`` and ``key``. Of 100 texts, ``rate`` are cut;
    of 100 cut ones, ``suffix_first`` begin with the suffix. The others stay plain, as do empty
    texts and those that hold a sentinel.
    """
    ends = token_ends(text)
    draws = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, cut, order = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or cut % 100 >= rate or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return text, len(ends), "plain", None, None
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    a, b = (int(ends[i - 1]) if i else 0 for i in (low, high))
    form = "spm" if order % 100 < suffix_first else "psm"
    chars = [len(piece.translate(None, CONTINUED)) for piece in (text[:a], text[a:b])]
    return write(text, (a, b), form), len(ends), form, *chars


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n`` (tokens), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``, the text to train on.

    See ``transform`` for the parameters. A null text counts as empty and a null key as an empty
    one. Rows with equal key and text come out equal; other columns are not read.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def written(texts: pd.Series, names: pd.Series) -> pd.DataFrame:
        rows = [transform(body, name, seed, rate, suffix_first)
                for body, name in zip(texts, names, strict=True)]
        return pd.DataFrame(rows, dtype=object,
                            columns=["output", "n", "form", "prefix_chars", "middle_chars"])

    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return docs.select(key, written(body, name).alias("made")).select(
        key, "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
        F.col("made.output").cast("string").alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an output was made from."""
    @F.pandas_udf("binary")
    def back(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series(list(map(read_back, outputs, forms)), dtype=object)

    output = F.col(output) if isinstance(output, str) else output
    return back(output.cast("binary"), form).cast("string")
