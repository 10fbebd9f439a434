"""Fill-in-the-middle texts against a plain rewriting with strings, and restored exactly."""

from __future__ import annotations

import hashlib
import random
import re

from quarry.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rewritten(text, key):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    first, second, cut, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or cut % 100 >= 50 or re.search("<[PSM]>", text):
        return text, len(tokens), "plain", None, None
    a, b = sorted((first % (len(tokens) + 1), second % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if order % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(tokens), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(tokens), "psm", len(prefix), len(middle)


def test_texts_are_rewritten_and_restored(monkeypatch):
    monkeypatch.setattr(fim, "BLOCK", 3)  # pieces are longer than what is exchanged at once
    draw, forms = random.Random(5), set()
    for key in range(4000):
        text = "".join(draw.choice(" \n\t\x0baé🙂<PSM> ") for _ in range(draw.randrange(25)))
        output, *rest = fim.transform(text.encode(), str(key))
        assert (output.decode(), *rest) == rewritten(text, key)
        assert fim.read_back(output, rest[1]).decode() == text
        forms.add(rest[1])
    assert forms == {"plain", "psm", "spm"}


def test_long_white_space_takes_linear_time():
    text = b"a" + b" " * 20_000_000
    output, tokens, form, *_ = fim.transform(text, "1", rate=100)
    assert tokens == 2 and fim.read_back(output, form) == text


def test_odd_rows(odd):
    for docs in (odd, odd.withColumnRenamed("bits", "form"), odd.limit(0)):
        made = fim.fill_in_middle(docs)
        got = made.withColumn("back", fim.restored("output", "form")).collect()
        rows = docs.collect()
        assert sorted((r.output, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0) for r in got) \
            == sorted((a, b, c, d or 0, e or 0) for a, b, c, d, e in (rewritten(
                r.text or "", "" if r.doc_id is None else r.doc_id) for r in rows))
        assert sorted(r.back for r in got) == sorted(r.text or "" for r in rows)
