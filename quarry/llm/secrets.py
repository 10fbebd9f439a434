"""Secret scans: credentials in a text, also where it hides them in encoded layers.

A text is scanned as it is. Then its URL and Unicode escapes are decoded in place, as often as it
takes, and after them its base64-encoded or compressed runs, since escapes may be part of those.
Each result is scanned and decoded again, until nothing is left to decode or a layer comes back
that was seen before. What a decoded layer shows is reported at the place in the original text
that holds it.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import use_text_batches

#: Kinds of secrets in the order of reports: pattern, group that holds the secret, its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ORDER = {kind: place for place, kind in enumerate(KINDS)}
#: Each match of "assign" holds one of these words in some case.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
#: URL escapes and Unicode escapes.
ESCAPED = re.compile(r"((?:%[0-9A-Fa-f]{2})+)|((?:\\u[0-9A-Fa-f]{4})+)")
#: Runs that may be base64 of 12 bytes or more, with all lines that it may be wrapped in.
PACKED = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,}"
                    r"(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*)={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: Bytes of UTF-8 that go on with a character.
CONTINUED = bytes(range(0x80, 0xC0))
#: Characters of the shortest base64 run.
LEAST_PACKED = 16
#: Bytes up to which the content of a compressed run takes its place in the text. Longer content is
#: read in blocks of that many characters, each of which repeats the last ``OVERLAP`` of the one
#: before.
LARGEST_LAYER, OVERLAP = 64 << 20, 8 << 20
#: Bytes that are inflated at once.
INFLATED = 1 << 20

Span = tuple[str, int, int]
#: A decoded run: start, end, what it says.
Part = tuple[int, int, str]
#: Base64 characters without a break: start, end, number of the line.
Piece = tuple[int, int, int]


def scan(text: str) -> list[Span]:
    """(kind, start, end) of the secrets of one layer, in code points, by start and kind."""
    found, lowered = [], text.lower()
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and not any(word in lowered for word in ASSIGN_WORDS):
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return sorted(found, key=_report_order)


def _report_order(span: Span) -> tuple[int, int, int]:
    return span[1], ORDER[span[0]], span[2]


def _is_compressed(data: bytes) -> bool:
    """Whether data begins as gzip or zlib data does."""
    if not (data[:2] == b"\x1f\x8b" or data[:1] == b"\x78"):
        return False
    try:
        zlib.decompressobj(wbits=47).decompress(data[:1024], 1024)  # takes either header
    except zlib.error:
        return False
    return True


def _inflating(blocks: Iterator[bytes], unused: list[int]) -> Iterator[bytes]:
    """Content of compressed data; ``unused`` gets the number of bytes after it in its block."""
    stream = zlib.decompressobj(wbits=47)
    for block in blocks:
        more = True
        while more and not stream.eof:
            content = stream.decompress(block, INFLATED)
            block = stream.unconsumed_tail
            more = len(block) > 0 or len(content) == INFLATED
            if content:
                yield content
        if stream.eof:
            unused.append(len(stream.unused_data))
            return
    raise ValueError("compressed data is cut off")


def _inflate(packed: Iterator[bytes]) -> tuple[str, int] | None:
    """The text in compressed data, however often it was compressed, and how many bytes held it;
    null if it is not text or is cut off. Of a text over ``LARGEST_LAYER``, the secrets. Reads no
    further than the data goes or makes sense."""
    unused: list[int] = []
    taken = 0

    def counted() -> Iterator[bytes]:
        nonlocal taken
        for block in packed:
            taken += len(block)
            yield block

    outermost = blocks = _inflating(counted(), unused)
    seen: set[bytes] = set()
    try:
        while _is_compressed(first := next(blocks, b"")):
            digest = hashlib.sha256(first).digest()
            if digest in seen:  # data that inflates to itself
                return None
            seen.add(digest)
            blocks = _inflating(chain([first], blocks), [])
        content, size = [first], len(first)
        for block in blocks:
            content.append(block)
            size += len(block)
            if size > LARGEST_LAYER:
                text = _secrets_of_blocks(chain(content, blocks))
                break
        else:
            text = b"".join(content).decode("utf-8")
        for _ in outermost:  # to where the data ends, also behind what it wraps
            pass
    except (zlib.error, ValueError):
        return None
    return text, taken - unused[0]


def _secrets_of_blocks(blocks: Iterator[bytes]) -> str:
    """One secret of each kind that a long text holds, as it is written there, a line for each."""
    decoder, found = codecs.getincrementaldecoder("utf-8")(), {}
    parts, size = [], 0
    for block in chain(blocks, [b""]):
        parts.append(decoder.decode(block, final=not block))
        size += len(parts[-1])
        if size >= LARGEST_LAYER or not block:
            text = "".join(parts)
            for kind, start, end in find_secrets(text)[1]:
                found.setdefault(kind, text[start:end])
            parts = [text[-OVERLAP:]]
            size = len(parts[0])
    return "\n".join(found.values())


def _unescaped(run: re.Match) -> str | None:
    """What a run of escapes says; null if it is not text."""
    escaped, unicode_escaped = run.groups()
    try:
        if escaped:
            return bytes.fromhex(escaped.replace("%", "")).decode("utf-8")
        return bytes.fromhex(unicode_escaped.replace("\\u", "")).decode("utf-16-be")
    except ValueError:
        return None


def _text(data: bytes) -> str | None:
    """Data as text, whatever characters it has; null if it is not UTF-8."""
    try:
        return data.decode("utf-8")
    except ValueError:
        return None


def _unpacked(packed: str) -> bytes:
    """The bytes that base64 stands for, of either alphabet and with or without padding. A single
    character after the last group of four says nothing and is left out."""
    packed = packed[:-1] if len(packed) % 4 == 1 else packed
    return base64.b64decode(packed.replace("-", "+").replace("_", "/") + "=" * (-len(packed) % 4))


def _text_bytes(data: bytes) -> int:
    """How many bytes from the start on are text; a last character may be cut off."""
    try:
        data.decode("utf-8")
    except UnicodeDecodeError as error:
        return len(data) if error.reason == "unexpected end of data" else error.start
    return len(data)


class _Run:
    """Base64 characters without a break, in pieces, and where stretches of them may end.

    ``ends`` are the characters up to the end of each piece. Everything is looked up by the number
    of a piece, so that a long run of short lines is read once and not once for each line.
    """

    def __init__(self, text: str, pieces: list[Piece]):
        self.pieces = pieces
        self.packed = [text[start:end] for start, end, _ in pieces]
        self.ends = list(accumulate(map(len, self.packed)))
        self.line_ends: list[int] = []  # the piece after each line
        for place, (_, _, line) in enumerate(pieces, 1):
            self.line_ends[line:] = [place]
        starts = [0, *self.line_ends]
        self.widths = [pieces[end - 1][1] - pieces[start][0] for start, end in pairwise(starts)]
        self.even_ends = list(range(1, len(self.widths) + 1))  # the line after those as wide
        for line in range(len(self.widths) - 2, -1, -1):
            if self.widths[line] == self.widths[line + 1]:
                self.even_ends[line] = self.even_ends[line + 1]

    def wrapped(self, first: int) -> int:
        """The piece after those that may be one text wrapped in lines from piece ``first`` on:
        lines of the same width, and a last one that is no wider."""
        start, _, line = self.pieces[first]
        width = self.pieces[self.line_ends[line] - 1][1] - start
        last = line + 1
        if last < len(self.widths) and self.widths[last] == width:
            last = self.even_ends[last]
        if last < len(self.widths) and self.widths[last] < width:
            last += 1
        return self.line_ends[last - 1]

    def blocks(self, first: int) -> Iterator[bytes]:
        """The bytes from piece ``first`` on, a few lines at a time."""
        rest, count = "", 16
        while first < len(self.packed):
            rest += "".join(self.packed[first:first + count])
            first, count = first + count, min(2 * count, 1 << 12)
            whole = len(rest) if first >= len(self.packed) else len(rest) // 4 * 4
            yield _unpacked(rest[:whole])
            rest = rest[whole:]

    def stretch(self, first: int) -> tuple[int, str, bool] | None:
        """The piece after those from ``first`` on that are base64 of one text, as many as can be,
        the text, and whether it was compressed; null if there is none. Only compressed data,
        which tells where it ends, may go on after lines of the same width."""
        before = self.ends[first] - len(self.packed[first])
        # Compressed data begins with the byte 1f or 78, which is one of these in base64.
        if self.packed[first][0] in "He" \
                and _unpacked("".join(self.packed[first:first + 4])[:4])[:1] in (b"\x1f", b"\x78"):
            inflated = _inflate(self.blocks(first))
            if inflated is not None:
                return bisect_left(self.ends, before - (-inflated[1] * 4 // 3)) + 1, \
                    inflated[0], True
        last, wrapped = first + 1, self.wrapped(first)
        if self.ends[wrapped - 1] - before < LEAST_PACKED:
            return None
        data = _unpacked(self.packed[first][:len(self.packed[first]) // 4 * 4])
        while (good := _text_bytes(data)) == len(data) and last < wrapped:
            last = min(2 * last - first, wrapped)
            packed = "".join(self.packed[first:last])
            data = _unpacked(packed[:len(packed) // 4 * 4])
        if good < len(data):
            last = min(last, bisect_right(self.ends, before + good * 4 // 3 + 1))
        while last > first and self.ends[last - 1] - before >= LEAST_PACKED:
            if (self.ends[last - 1] - before) % 4 != 1:
                text = _text(_unpacked("".join(self.packed[first:last])))
                if text is not None:
                    return last, text, False
            last -= 1
        return None


def _by_line(packed: list[str], pieces: list[Piece], text: str) -> Iterator[Part]:
    """The text of wrapped base64 line by line, so that secrets are reported at their lines.

    Line breaks go, but for those between two secrets: there each line is a value of its own.
    """
    ends, at, line = list(accumulate(map(len, packed))), 0, 0
    data, done, before = text.encode("utf-8"), 0, None
    while at < len(pieces):
        after = at
        while after < len(pieces) and pieces[after][2] == pieces[at][2]:
            after += 1
        stop = len(data) if after == len(pieces) else ends[after - 1] * 3 // 4
        # A character that two lines share belongs to the first.
        said = text[line:line + len(data[done:stop].translate(None, CONTINUED))]
        if before is not None:
            apart = any(end == len(before) for _, _, end in scan(before)) \
                and any(start == 0 for _, start, _ in scan(said))
            yield pieces[at - 1][1], pieces[at][0], "\n" if apart else ""
        yield pieces[at][0], pieces[after - 1][1], said
        at, line, done, before = after, line + len(said), stop, said


def _packed_parts(run: re.Match, cuts: list[int]) -> Iterator[Part]:
    """The base64 in a run: all of it or, where that is not text, the longest stretches that are.

    Stretches begin and end at line breaks and at ``cuts``, the places where an escape was: ``/``
    may belong to the base64 or divide it from a path.
    """
    pieces: list[Piece] = []
    for number, line in enumerate(LINE.finditer(run.string, *run.span(1))):
        start, end = line.span()
        edges = [start, *cuts[bisect_right(cuts, start):bisect_left(cuts, end)], end]
        pieces += [(a, b, number) for a, b in pairwise(edges)]
    found, first = _Run(run.string, pieces), 0
    while first < len(pieces):
        stretch = found.stretch(first)
        if stretch is None:
            first += 1
            continue
        last, text, inflated = stretch
        parts = [(pieces[first][0], pieces[last - 1][1], text)] if inflated \
            else list(_by_line(found.packed[first:last], pieces[first:last], text))
        if last == len(pieces):  # the padding belongs to the last part
            parts[-1] = (parts[-1][0], run.end(), parts[-1][2])
        yield from parts
        first = last


class _Layer:
    """A decoded text and how its positions map to the layer that it was decoded from.

    ``cuts`` are the places in ``text`` where escapes began or ended, in order.
    """

    def __init__(self, text: str, cuts: list[int]):
        escapes = list(ESCAPED.finditer(text)) if "%" in text or "\\u" in text else []
        parts = [(*run.span(), found) for run in escapes
                 if (found := _unescaped(run)) is not None]
        cuts = sorted({*cuts, *(edge for run in escapes for edge in run.span())})
        if not parts:
            parts = [part for run in PACKED.finditer(text)
                     for part in _packed_parts(run, cuts)]
        pieces, at, self.outer = [], 0, [(0, 0, 0, 0)]  # decoded start, end; encoded start, end
        for begin, end, found in parts:
            pieces += [text[at:begin], found]
            start = self.outer[-1][1] + begin - self.outer[-1][3]
            self.outer.append((start, start + len(found), begin, end))
            at = end
        self.changed = len(parts) > 0
        self.text = "".join([*pieces, text[at:]]) if parts else text
        self.cuts = sorted({self._decoded_place(cut) for cut in cuts})

    def _decoded_place(self, at: int) -> int:
        """Where a place of the encoded text is in the decoded one."""
        run = self.outer[bisect_right(self.outer, at, key=lambda r: r[2]) - 1]
        return run[0] if at == run[2] else run[1] + max(at - run[3], 0)

    def place(self, start: int, end: int) -> tuple[int, int]:
        """The span of the encoded text that holds a span of the decoded one."""
        first = self.outer[bisect_right(self.outer, start, key=lambda r: r[0]) - 1]
        last = self.outer[bisect_right(self.outer, end - 1, key=lambda r: r[0]) - 1]
        return (first[2] if start < first[1] else first[3] + start - first[1],
                last[3] if end <= last[1] else last[3] + end - last[1])


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The secrets that a text shows as it is, and all of them with those in decoded layers."""
    text = text or ""
    shown = scan(text)
    spans, seen, layers = set(shown), {hashlib.sha256(text.encode("utf-8", "replace")).digest()}, []
    cuts: list[int] = []
    while (layer := _Layer(text, cuts)).changed:
        text, cuts = layer.text, layer.cuts
        digest = hashlib.sha256(text.encode("utf-8", "replace")).digest()
        if digest in seen:
            break
        seen.add(digest)
        layers.append(layer)
        for kind, start, end in scan(text):
            for outer in reversed(layers):
                start, end = outer.place(start, end)
            spans.add((kind, start, end))
    return shown, sorted(spans, key=_report_order)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def secret_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``; ``n_assign``, ``n_access`` and ``n_hex``, the secrets that
    the text shows as it is; ``base_sha256`` of their spans; ``spans``, with the secrets of
    decoded layers; and ``n_decoded``, how many spans only those layers gave.

    Spans are written ``kind:start:end`` (code points, end exclusive), joined by commas. A null
    text counts as empty.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                  "n_decoded long")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            shown, spans = find_secrets(value)
            kinds = [kind for kind, _, _ in shown]
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(written(shown).encode())
                         .hexdigest(), written(spans), len(spans) - len(shown)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256",
                                           "spans", "n_decoded"])

    use_text_batches(docs.sparkSession)
    return docs.select(key, report(F.col(text)).alias("found")).select(key, "found.*")
