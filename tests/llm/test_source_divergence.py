"""The source divergence audit against a count of all terms in one place."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import source_divergence
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(rows, least, top):
    used, documents, found = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        lang, source, text = row.lang or "", row.source or "", row.text or ""
        terms = TERM.findall(text.translate({c: c + 32 for c in range(65, 91)}))
        used[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang, within in documents.items():
        kept = [term for term, n in within.items() if n >= least]

        def scaled(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}

        own = {source: scaled(counts) for (of, source), counts in used.items() if of == lang}
        usual = scaled(sum((counts for (of, _), counts in used.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode())
                     for other, q in own.items() if other != source]
            terms = [(usual[t] - p[t], t.encode()) for t in kept
                     if used[lang, source][t] and p[t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item.decode(), -value, rank)
                          for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("digest_bits", [64, 11])  # so short that many terms share a digest
def test_audit_equals_a_full_count(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 500)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    got = source_divergence.divergence(docs, least_documents=5, top=7, digest_bits=digest_bits)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == audited(docs.collect(), 5, 7)


def test_odd_rows(odd):
    for least in (1, 100):  # the second keeps no term at all
        for docs in (odd, odd.withColumnRenamed("bits", "term"), odd.limit(0)):
            got = source_divergence.divergence(docs, least_documents=least).collect()
            assert {tuple(r) for r in got} == audited(docs.collect(), least, 50)
