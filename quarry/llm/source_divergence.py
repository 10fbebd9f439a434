"""Source divergence audit: how the wording of each source differs from the others of its language.

The vocabulary of a large corpus is mostly text that no report ever shows, so text moves last.
Every task counts the terms of its own documents and stores them once, as columns. The shuffle
then reads and moves a 64-bit digest of each term with its counts. The least and the greatest value
of a second digest tell whether two terms share the first; such terms are counted again by their
text. Terms that the report names get their text back at the end.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir

#: A term in UTF-8: letters A to Z in either case and all characters beyond ASCII.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Different terms, by source, that a task holds before it hands their counts on.
HELD_TERMS = 1_000_000
#: Probabilities are whole numbers of this fraction; each count is raised by ``EXTRA`` first.
SCALE, EXTRA = 1_000_000_000, 5
#: ``SCALE`` in steps that keep products within 64 bits for up to 9 * 10**15 terms.
STEP = 1000
#: Cells of the table of terms and sources that is compared at once.
CELLS = 1 << 22

Number = Column | np.ndarray | int
COUNTED = "lang string, term binary, documents long, places array<int>, counts array<long>"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of the documents of one task, by language: how many ``documents`` have each, and its
    ``counts`` in the sources at ``places``."""
    occurrences, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, within in documents.items():
            row = dict(zip(within, range(len(within)), strict=True))
            sources = occurrences[lang]
            rows = np.fromiter((row[t] for found in sources.values() for t in found), np.int64)
            counts = np.fromiter((n for found in sources.values() for n in found.values()), np.int64)
            places = np.repeat(np.array(list(sources), np.int32), list(map(len, sources.values())))
            order = np.argsort(rows, kind="stable")
            starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(row)))])
            starts = pa.array(starts, pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(row), pa.string()), pa.array(row, pa.binary()),
                pa.array(within.values(), pa.int64()),
                pa.ListArray.from_arrays(starts, pa.array(places[order])),
                pa.ListArray.from_arrays(starts, pa.array(counts[order]))],
                ["lang", "term", "documents", "places", "counts"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, place, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "place")),
                                     batch.column("text"), strict=True):
            found, known = Counter(map(itemgetter(0), TERM.finditer(text.as_py().lower()))), \
                occurrences[lang][place]
            held -= len(known)
            known.update(found)
            documents[lang].update(found.keys())
            held += len(known)
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def scaled(occurrences: Number, total: Number, terms: Number,
           divide: Callable[[Number, Number], Number] = np.floor_divide) -> Number:
    """Smoothed probability of a term: 1 + floor(SCALE * (occurrences + EXTRA) / (total + EXTRA *
    terms)), by long division in whole numbers. Takes numpy arrays, or columns and their way to
    ``divide``."""
    divisor, rest, digits = total + EXTRA * terms, occurrences + EXTRA, 0
    for _ in range(3):
        rest = rest * STEP
        digits = digits * STEP + divide(rest, divisor)
        rest = rest % divisor
    return digits + 1


def whole_quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of all sources of a language over the terms of each batch.

    A row has a term's ``lang``, the ``totals`` and ``terms`` of the language's sources, and the
    ``places`` of those that use the term with their ``counts``. Gives ``lang``, the ``place`` of
    a source and its ``differences`` from every source.
    """
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(languages.dictionary):
            rows = batch.filter(pa.compute.equal(languages.indices, number))
            totals = np.array(rows.column("totals")[0].as_py(), np.int64)
            terms = rows.column("terms")[0].as_py()
            sums = np.zeros((len(totals), len(totals)), np.int64)
            step = max(1, CELLS // len(totals))
            for start in range(0, rows.num_rows, step):
                part = rows.slice(start, step)
                places, counts = part.column("places"), part.column("counts")
                row = np.repeat(np.arange(part.num_rows), places.value_lengths())
                table = np.zeros((len(totals), part.num_rows), np.int64)
                table[places.flatten().to_numpy(), row] = counts.flatten().to_numpy()
                table = scaled(table, totals[:, None], terms)
                for place, own in enumerate(table):
                    sums[place] += np.abs(table - own).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(totals), pa.string()),
                 pa.array(range(len(totals)), pa.int32()), pa.array(list(sums), pa.list_(pa.int64()))],
                ["lang", "place", "differences"])


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               least_documents: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    A language keeps the terms that at least ``least_documents`` of its documents have. Each of its
    sources, and the language as a whole, gives every kept term a smoothed probability (see
    ``scaled``). Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: ``item`` is another source of the language and ``value`` the summed
      difference from it over all kept terms;
    * part ``term``: ``item`` is one of the ``top`` terms that the source uses more than its
      language does, and ``value`` by how much.

    Ranks count from 1, greatest value first, then by ``item``. Terms are compared with A to Z in
    lower case. Null texts, languages and sources count as empty. Repeated documents count again.
    An empty table gives no rows, and a source without terms still has its pairs. Other columns
    are not read. ``digest_bits`` shortens the digests, to show that shared ones do no harm.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "divergence")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    body, *group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                    for c, name in ((text, "text"), (lang, "lang"), (source, "source"))]
    sources = stored(docs.select(*group).distinct().withColumn("place", F.row_number().over(
        Window.partitionBy("lang").orderBy("source")) - 1), "sources")
    counted = stored(docs.select(*group, body.cast("binary").alias("text"))
                     .join(sources, ["lang", "source"]).select("lang", "place", "text")
                     .mapInArrow(count_terms, COUNTED)
                     .withColumn("term", F.col("term").cast("string"))
                     .withColumns({"digest": F.shiftright(F.xxhash64("term"), 64 - digest_bits),
                                   "second": F.xxhash64(F.lit("second digest"), "term")}),
                     "counted")

    def frequent(rows: DataFrame, term: Column) -> DataFrame:
        """Kept terms, one row each, with the places of the sources that use them."""
        return rows.select("lang", "digest", term.alias("term"), "second", "documents", "places",
                           "counts").repartition("lang", "digest") \
            .select("*", F.posexplode(F.arrays_zip("places", "counts")).alias("at", "use")) \
            .groupBy("lang", "digest", "term", F.col("use.places").alias("place")).agg(
                F.sum("use.counts").alias("n"), F.min("second").alias("least"),
                F.max("second").alias("most"),
                F.sum(F.when(F.col("at") == 0, F.col("documents"))).alias("documents")) \
            .groupBy("lang", "digest", "term").agg(
                F.sum("n").alias("in_language"), F.sum("documents").alias("documents"),
                (F.min("least") < F.max("most")).alias("shared"),
                F.collect_list(F.struct("place", "n")).alias("uses")) \
            .where(F.col("documents") >= least_documents).drop("documents")

    by_digest = stored(frequent(counted, F.lit(None).cast("string")), "by-digest")
    shared = stored(by_digest.where("shared").select("lang", "digest"), "shared")
    by_text = frequent(counted.join(shared, ["lang", "digest"], "left_semi"), F.col("term"))
    kept = stored(by_digest.where("not shared").unionByName(by_text).drop("shared"), "kept")

    # One row per source and per language, whatever the size of the texts.
    sizes = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.place") \
        .agg(F.sum("use.n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"),
                                     F.sum("in_language").alias("lang_total"))
    sources = stored(sources.join(sizes, ["lang", "place"], "left").join(terms, "lang", "left")
                     .fillna(0, ["total", "terms", "lang_total"]), "sizes")

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = scaled(F.col("use.n"), F.col("total"), F.col("terms"), whole_quotient)
    usual = scaled(F.col("in_language"), F.col("lang_total"), F.col("terms"), whole_quotient)
    leading = stored(kept.select("lang", "digest", "term", "in_language", F.explode("uses").alias("use"))
                     .withColumn("place", F.col("use.place")).join(sources, ["lang", "place"])
                     .select("lang", "source", "digest", "term", (own - usual).alias("value"))
                     .where("value > 0").withColumn("at", F.rank().over(
                         Window.partitionBy("lang", "source").orderBy(F.desc("value"))))
                     .where(F.col("at") <= top), "leading")
    names = counted.select("lang", "digest", F.col("term").alias("name")) \
        .join(leading.where("term is null").select("lang", "digest").distinct(), ["lang", "digest"],
              "left_semi").distinct()
    by_term = leading.join(names, ["lang", "digest"], "left").select(
        "lang", "source", F.lit("term").alias("part"), F.coalesce("term", "name").alias("item"), "value") \
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)

    families = sources.groupBy("lang", "terms").agg(
        F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias("totals"))
    sums = kept.select("lang", F.col("uses.place").alias("places"), F.col("uses.n").alias("counts")) \
        .join(families, "lang") \
        .mapInArrow(compare_sources, "lang string, place int, differences array<long>") \
        .select("lang", "place", F.posexplode("differences").alias("other", "difference")) \
        .groupBy("lang", "place", "other").agg(F.sum("difference").alias("value"))
    others = sources.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = sources.select("lang", "source", "place").join(others, "lang").where("place <> other") \
        .join(sums, ["lang", "place", "other"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                F.coalesce("value", F.lit(0)).alias("value")) \
        .withColumn("rank", F.row_number().over(best_first))
    return pairs.unionByName(by_term)
