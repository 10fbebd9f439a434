"""Token counts of byte-level BPE tokenizers, for a whole text and for each of its prefixes.

The tokens of a text's prefix follow from those of shorter prefixes: the last token of a prefix
is the one vocabulary entry that ends there and that the merges leave beside the last token of
the prefix before it. One pass over a text so gives the exact count at every prefix. Kept with
the text, the counts answer how many tokens a cut text has, or where to cut it for a budget,
without encoding again.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.batches import use_text_batches

#: How byte-level BPE splits a text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A word with the white space before it; no token reaches over its end.
SPACE = r"[^\S\x1c-\x1f]"
WORD = re.compile(rf"{SPACE}*[\S\x1c-\x1f]+|{SPACE}+")
LEADING_SPACE = re.compile(f"{SPACE}*")
#: Endings that are one piece when whole, but two when their last letter is cut off.
SPLIT_WHEN_CUT = {"'re", "'ve", "'ll"}
#: Vocabularies show bytes that print as themselves and the others as characters from 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
SHOWN_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTED)}
#: Entries that one Python worker remembers, and the longest word that it remembers.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 60


class PrefixCounter:
    """Exact token counts at every prefix, for one byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        split = content["pre_tokenizer"] or {}
        if content["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" \
                or split.get("add_prefix_space") or content["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer or added space is supported")
        self.model = Tokenizer.from_str(definition).model
        self.ids = dict(content["model"]["vocab"])
        self.tokens = {number: token for token, number in self.ids.items()} | {-1: ""}
        self.longest = max(map(len, self.ids))
        special = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.stay_apart: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def _apart(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joint text gives these two tokens again."""
        if len(self.stay_apart) >= REMEMBERED:
            self.stay_apart.clear()
        pair = [self.tokens[left], self.tokens[right]]
        found = [t.value for t in self.model.tokenize("".join(pair))]
        known = self.stay_apart[left << 32 | right] = found == [t for t in pair if t]
        return known

    def _piece(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece that merging treats as one."""
        shown = piece.encode("utf-8", "replace").decode("latin-1").translate(SHOWN_BYTES)
        ids, known, longest = self.ids, self.stay_apart, self.longest
        last, counts = [-1], [0]
        for end in range(1, len(shown) + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                token = ids.get(shown[start:end])
                if token is not None:
                    apart = known.get(last[start] << 32 | token)
                    if apart or apart is None and self._apart(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        if len(shown) == len(piece):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode("utf-8", "replace")) for c in piece)]

    def _word(self, word: str) -> bytes:
        """Growth of the count with each code point of a word, as signed bytes."""
        counts: list[int] = []
        for piece in SPLIT.findall(word):
            grown = self._piece(piece)
            if piece[0] == "'" and piece in SPLIT_WHEN_CUT:
                grown[1] = 2
            done = counts[-1] if counts else 0
            counts += [done + n for n in grown] if done else grown
        space = LEADING_SPACE.match(word).end()
        if space > 1:  # a prefix that ends in white space has all of it as one piece
            counts[:space] = self._piece(word[:space])
        return array("b", [n - before for before, n in zip([0, *counts], counts)]).tobytes()

    def growth(self, text: str) -> bytes:
        """One signed byte per code point: what it adds to the count of the prefix before it.

        Strings of special tokens count as one token where they stand in the text.
        """
        if self.special and self.special.search(text):
            out, parts = [], self.special.split(text)
            for plain, special in zip(parts[::2], [*parts[1::2], ""], strict=True):
                body = self._plain(plain + special[:-1])
                if special:
                    whole = _total(self._plain(plain)) + 1
                    body += array("b", [whole - _total(body)]).tobytes()
                out.append(body)
            return b"".join(out)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        known, out = self.words, []
        for word in WORD.findall(text):
            grown = known.get(word)
            if grown is None:
                grown = self._word(word)
                if len(word) <= LONGEST_REMEMBERED and len(known) < REMEMBERED:
                    known[word] = grown  # the frequent words come early and stay
            out.append(grown)
        return b"".join(out)


def _total(growth: bytes) -> int:
    return int(np.frombuffer(growth, np.int8).sum(dtype=np.int64))


@lru_cache(maxsize=4)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_growth(text: str | Column, definition: str) -> Column:
    """The growth of the token count along each text, as BINARY with a byte per code point."""

    @F.pandas_udf("binary")
    def grown(texts: pd.Series) -> pd.Series:
        counter = _counter(definition)
        return pd.Series([counter.growth(t or "") for t in texts], dtype=object)

    return grown(text)


def tokens_and_cut(growth: str | Column, budget: int) -> Column:
    """From stored growth: ``tokens`` of the whole text, and ``fits``, the number of code points
    of its longest prefix that has at most ``budget`` tokens."""

    @F.pandas_udf("tokens long, fits long")
    def answer(stored: pd.Series) -> pd.DataFrame:
        rows = []
        for steps in stored:
            counts = np.cumsum(np.frombuffer(steps or b"", np.int8), dtype=np.int64)
            fits = np.flatnonzero(counts <= budget)
            rows.append((counts[-1] if len(counts) else 0, fits[-1] + 1 if len(fits) else 0))
        return pd.DataFrame(rows, columns=["tokens", "fits"], dtype="int64")

    return answer(growth)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more
    than ``limit`` tokens) and ``chars_in_limit`` (code points that fit in it).

    ``tokenizer`` is the path of a byte-level BPE definition (JSON), read here and sent along
    with the tasks. A null text counts as empty.
    """
    use_text_batches(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    body = F.coalesce(text, F.lit(""))
    counted = docs.select(F.col(key), F.octet_length(body).cast("long").alias("n_bytes"),
                          tokens_and_cut(prefix_growth(body, definition), limit).alias("found"))
    return counted.select(key, "n_bytes", F.col("found.tokens").alias("n_tokens"),
                          (F.col("found.tokens") > limit).alias("over_limit"),
                          F.col("found.fits").alias("chars_in_limit"))
