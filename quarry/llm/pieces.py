"""SentencePiece encoding and decoding, with very long documents split over many tasks.

The tokens of a text are the one way through it on which every two neighbours stay apart when
their joint text is encoded. A long document is cut into chunks. Of each chunk only one thing
matters to the others: which token crosses its start and which crosses its end. So a chunk gives
a max-plus matrix from the first to the second, 0 where neighbours stay apart all the way and
minus infinity (no entry) where they do not. The matrices are multiplied along the document,
which is associative, to settle the token at every cut; each chunk then lists its own tokens
alone. Between two words no token crosses, so a matrix needs a search in the words at the cuts
only; the library encodes what lies between them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.batches import use_text_batches
from quarry.session import work_dir

MARK = "▁"  # stands for a space inside the model
CHUNK = 1 << 16
#: Between these two characters no piece crosses: the end of a word and the space after it.
WORD_END = re.compile(f"(?<=[^{MARK}])(?={MARK})")
#: Words that one Python worker remembers: the frequent ones come early and stay.
REMEMBERED = 150_000

#: A token as (start, end), relative to a chunk; a matrix as {token at start: {token at end}}.
Token = tuple[int, int]
Matrix = dict[Token, set[Token]]


class Pieces:
    """Encoding of parts of a text by a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.rank = {self.library.id_to_piece(i): (self.library.get_score(i), i)
                     for i in range(size) if not (self.library.is_control(i)
                     or self.library.is_byte(i) or self.library.is_unknown(i))}
        self.longest = max(map(len, self.rank))
        if any(WORD_END.search(piece) for piece in self.rank):
            raise ValueError("pieces that reach over a word's end are not supported")
        self.known: dict[tuple[str, str], bool] = {}
        self.byte = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words = {"": array("i", self.ids([MARK])).tobytes()}

    def _merged(self, text: str) -> list[str]:
        """Tokens of a short text: the best-ranked neighbours merge first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            score, place = max((self.rank.get(a + b, (float("-inf"),))[0], -i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == float("-inf"):
                break
            parts[-place:2 - place] = ["".join(parts[-place:2 - place])]
        return parts

    def apart(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when their joint text is encoded."""
        if (left, right) not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[left, right] = self._merged(left + right) == [t for t in (left, right) if t]
        return self.known[left, right]

    def is_token(self, text: str) -> bool:
        return len(text) == 1 or text in self.rank

    def crossing(self, text: str, cut: int) -> list[Token]:
        """Every token of ``text`` that could end at ``cut`` or reach over it."""
        return [(a, b) for a in range(max(0, cut - self.longest), cut)
                for b in range(cut, min(len(text), a + self.longest) + 1)
                if self.is_token(text[a:b])]

    def walk(self, text: str, first: Token, stop: int) -> dict[int, int]:
        """From token ``first`` on: the start of the last token, by each place where it can end,
        up to ``stop``. There is at most one for each place."""
        start_of = {first[1]: first[0]}
        for end in range(first[1] + 1, stop + 1):
            for start in range(end - 1, max(first[1], end - self.longest) - 1, -1):
                if start in start_of and self.is_token(text[start:end]) \
                        and self.apart(text[start_of[start]:start], text[start:end]):
                    start_of[end] = start
                    break
        return start_of

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each whole text, as lists; a null text counts as empty.

        The texts are cut into words, and each different word of them all is encoded once.
        """
        texts = pc.replace_substring(texts.fill_null(""), MARK, " ")
        # Of the spaces before a word only the first is a cut; the others belong to the word.
        runs = pc.match_substring_regex(texts, "^ |  ")
        words = pc.split_pattern(pc.replace_with_mask(
            pc.replace_substring(texts, " ", MARK), runs,
            pc.replace_substring_regex(texts.filter(runs), "([^ ]) ", rf"\1{MARK}")), MARK)
        coded = words.values.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self._word_ids(different)
        ends = np.cumsum([0, *map(len, ids)]) // 4
        spelled = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(
            b"".join(ids), np.int32)).take(coded.indices)
        found = pa.ListArray.from_arrays(spelled.offsets.take(words.offsets), spelled.values)
        return pc.if_else(pc.equal(texts, ""), pa.scalar([], found.type), found)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of different words, as 32-bit integers; a word comes without its first mark."""
        ids = list(map(self.words.get, words))
        new = [i for i, known in enumerate(ids) if known is None]
        found = self.library.encode([words[i] for i in new], num_threads=1)
        for i, numbers in zip(new, found, strict=True):
            ids[i] = array("i", numbers).tobytes()
        if len(self.words) < REMEMBERED:
            self.words.update((words[i], ids[i]) for i in new if len(words[i]) < 60)
        return ids

    def ids(self, tokens: list[str]) -> list[int]:
        """Token numbers; a character that the model lacks is spelled in bytes."""
        out: list[int] = []
        for token in tokens:
            if token in self.rank:
                out.append(self.rank[token][1])
            else:
                out += [self.byte[b] for b in token.encode("utf-8", "replace")]
        return out


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def spaced(text: str) -> str:
    """A text as the model sees it: with a mark before it and for each space."""
    return MARK + text.replace(" ", MARK) if text else ""


def cut_up(text: str, size: int, margin: int) -> Iterator[tuple[int, int, str]]:
    """(number, length of the part before the chunk, text) of the chunks of a document, each
    with ``margin`` characters of its neighbours."""
    body = spaced(text)
    for number, at in enumerate(range(0, len(body), size)):
        before = min(at, margin)
        yield number, before, body[at - before:at + size + margin]


def _word_ends(text: str, start: int, stop: int) -> tuple[int, int] | None:
    """First and last word end from ``start`` to ``stop``; null if there is none."""
    first = WORD_END.search(text, start, min(len(text), stop + 1))
    if first is None or first.start() > stop:
        return None
    last = first.start()
    for place in range(stop, last, -1):
        if place < len(text) and text[place] == MARK != text[place - 1]:
            last = place
            break
    return first.start(), last


def transfer(pieces: Pieces, text: str, before: int, size: int) -> Matrix:
    """The matrix of one chunk: for each token at its start, the tokens that can cross its end.

    Tokens are relative to the chunk's start. The document's own start and end, where nothing
    crosses, are the empty token.
    """
    stop = min(len(text), before + size)
    at_start = pieces.crossing(text, before) if before else [(0, 0)]
    at_end = pieces.crossing(text, stop) if stop < len(text) else None
    ends = _word_ends(text, before, stop - 1)
    matrix: Matrix = {}

    def leads_to(first: Token, target: int) -> set[Token]:
        if at_end is None:
            return {(target - before, target - before)} \
                if target in pieces.walk(text, first, target) else set()
        reach = pieces.walk(text, first, max(b for _, b in at_end))
        return {(a - before, b - before) for a, b in at_end if reach.get(b) == a and b > first[1]
                or (a, b) == first}

    beyond = leads_to((ends[1], ends[1]), stop) if ends else None
    for first in at_start:
        if ends is None or first[1] > ends[0]:
            found = leads_to(first, stop)
        else:
            found = beyond if ends[0] in pieces.walk(text, first, ends[0]) else set()
        if found:
            matrix[first[0] - before, first[1] - before] = found
    return matrix


def product(left: Matrix, right: Matrix, size: int) -> Matrix:
    """Max-plus product of the matrices of two neighbouring stretches; ``size`` is the length
    of the left one's last chunk, from which its last tokens are counted."""
    joined = {first: {last for a, b in ends for last in right.get((a - size, b - size), ())}
              for first, ends in left.items()}
    return {first: ends for first, ends in joined.items() if ends}


def settle(matrices: list[Matrix], size: int) -> list[tuple[Token, Token]]:
    """The tokens at the start and the end of each chunk, from the chunks' matrices in order."""
    so_far, heads = matrices[0], [matrices[0]]
    for matrix in matrices[1:]:
        so_far = product(so_far, matrix, size)
        heads.append(so_far)
    (last,) = heads[-1][0, 0]
    found = []
    for number in range(len(matrices) - 1, -1, -1):
        if number:
            reached = [(a - size, b - size) for a, b in heads[number - 1][0, 0]]
            (first,) = [t for t in reached if last in matrices[number].get(t, ())]
        else:
            first = (0, 0)
        found.append((first, last))
        last = (first[0] + size, first[1] + size)
    return found[::-1]


def trace(pieces: Pieces, text: str, before: int, first: Token, last: Token) -> list[int]:
    """Ids of a chunk's tokens: those after ``first``, up to and with ``last``."""
    first, last = ((a + before, b + before) for a, b in (first, last))
    if first == last and first[0] < first[1]:
        return []

    def back(token: Token, end: int) -> list[str]:
        start_of, out = pieces.walk(text, token, end), []
        while end > token[1]:
            out.append(text[start_of[end]:end])
            end = start_of[end]
        return out[::-1]

    ends = _word_ends(text, first[1], last[0])
    if ends is None:
        return pieces.ids(back(first, last[1]))
    between = pieces.encode(pa.array([text[ends[0] + 1:ends[1]]]))  # the mark comes by itself
    return [*pieces.ids(back(first, ends[0])), *between.flatten().to_numpy().tolist(),
            *pieces.ids(back((ends[1], ends[1]), last[1]))]


def _read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: str, text: str = "text", into: str = "pieces",
           chunk: int = CHUNK) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``into`` (ARRAY<INT>), replacing a column of
    that name; the ids are those that the library gives for the whole text.

    ``model`` is the path of a byte-pair SentencePiece model; it is read here and sent along
    with the tasks. Texts of up to ``chunk`` characters are encoded in one go, longer ones in
    chunks by many tasks, each different long text once. Null and empty texts have no tokens.
    """
    spark, content = docs.sparkSession, _read_model(model)
    use_text_batches(spark)
    docs = docs.drop(into)

    @F.pandas_udf("array<int>")
    def at_once(texts: pd.Series) -> pd.Series:
        return _pieces(content).encode(pa.array(texts, pa.string())).to_pandas()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = 2 * _pieces(content).longest
        for batch in batches:
            for digest, body in zip(batch["digest"], batch["body"], strict=True):
                for number, before, part in cut_up(body, chunk, margin):
                    yield pd.DataFrame({"digest": [digest], "number": [number],
                                        "before": [before], "part": [part]})

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [transfer(_pieces(content), part, before, chunk)
                     for part, before in zip(batch["part"], batch["before"], strict=True)]
            batch["matrix"] = [[n for first, ends in m.items() for last in sorted(ends)
                                for n in (*first, *last)] for m in found]
            yield batch[["digest", "number", "matrix"]]

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values("number"), []
        for flat in rows["matrix"]:
            matrix: Matrix = {}
            for a, b, c, d in np.asarray(flat).reshape(-1, 4).tolist():
                matrix.setdefault((a, b), set()).add((c, d))
            found.append(matrix)
        cuts = [[*first, *last] for first, last in settle(found, chunk)]
        return pd.DataFrame({"digest": rows["digest"], "number": rows["number"], "cuts": cuts})

    @F.pandas_udf("array<int>")
    def traced(parts: pd.Series, befores: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([np.array(trace(_pieces(content), part, before, (a, b), (c, d)), np.int32)
                          for part, before, (a, b, c, d) in zip(parts, befores, cuts, strict=True)],
                         dtype=object)

    size = F.length(F.coalesce(text, F.lit("")))
    # Marked so that Spark encodes once, not again for each use of the ids.
    short = docs.where(size <= chunk).withColumn(into, at_once.asNondeterministic()(F.col(text)))
    long = docs.where(size > chunk)
    folder = work_dir(spark, "pieces")
    long.select(F.sha2(text, 256).alias("digest"), F.col(text).alias("body")) \
        .mapInPandas(cut, "digest string, number long, before long, part string") \
        .dropDuplicates(["digest", "number"]).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    cuts = chunks.mapInPandas(matrices, "digest string, number long, matrix array<long>") \
        .groupBy("digest").applyInPandas(settled, "digest string, number long, cuts array<long>")
    encoded = chunks.join(cuts, ["digest", "number"]) \
        .select("digest", F.struct("number", traced("part", "before", "cuts").alias("ids"))
                .alias("ids")) \
        .groupBy("digest").agg(F.sort_array(F.collect_list("ids")).alias("ids")) \
        .select(F.col("digest").alias("_digest"), F.flatten("ids.ids").alias(into))
    joined = long.withColumn("_text_digest", F.sha2(text, 256)) \
        .join(encoded, F.col("_text_digest") == F.col("_digest")).select(*docs.columns, into)
    return short.unionByName(joined)


def decode(pieces: str | Column, model: str) -> Column:
    """The texts that token ids stand for."""
    content = _read_model(model)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        library = _pieces(content).library
        return pd.Series([library.decode(np.asarray(i).tolist()) if i is not None and len(i)
                          else "" for i in ids], dtype=object)

    return text(pieces)
