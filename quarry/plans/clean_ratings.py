"""Raw ratings as a clean table: one spelling per country and category, no repeated rows.

Values that differ only in case or outer white space are one value. All its rows take the spelling
that most of them have, so cleaning a clean table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import spread_left_join

#: Every character that Unicode counts as white space.
WHITE_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
    0x205F, 0x3000]))
SPELLED = ["country", "category"]
LEAST, MOST = 1.0, 5.0


def reason_to_reject() -> Column:
    """Why a rating cannot be used; null if it can."""
    return F.when(F.col("rating").isNull(), "no rating") \
        .when(F.isnan("rating"), "rating is not a number") \
        .when(~F.col("rating").between(LEAST, MOST), f"rating is not from {LEAST:g} to {MOST:g}")


def rejected(ratings: DataFrame) -> DataFrame:
    """The ratings that the clean table leaves out, as they came, with the ``reason``."""
    return ratings.withColumn("reason", reason_to_reject()).where("reason is not null")


def _trimmed(column: str) -> Column:
    return F.nullif(F.btrim(column, F.lit(WHITE_SPACE)), F.lit(""))


def _usual_spellings(ratings: DataFrame, column: str) -> DataFrame:
    """For each value in lower case (``_key``) its most frequent spelling, or the least of these."""
    return ratings.groupBy(_trimmed(column).alias("spelling")).agg((-F.count(F.lit(1))).alias("n")) \
        .where("spelling is not null").groupBy(F.lower("spelling").alias("_key")) \
        .agg(F.min(F.struct("n", "spelling")).alias("usual")) \
        .select("_key", F.col("usual.spelling").alias("_usual"))


def clean(ratings: DataFrame) -> DataFrame:
    """The usable ratings, each once, with the usual spellings. Rejected ones count for these too."""
    kept = ratings.where(reason_to_reject().isNull())
    for column in SPELLED:
        kept = spread_left_join(kept.withColumn("_key", F.lower(_trimmed(column))),
                                _usual_spellings(ratings, column), ["_key"],
                                counted=ratings.select(F.lower(_trimmed(column)).alias("_key"))) \
            .withColumn(column, F.col("_usual")).drop("_key", "_usual")
    return kept.distinct()


# Reference SQL (DuckDB dialect).

_CHARACTERS = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)
CLEAN_RATINGS_SQL = f"""
WITH trimmed AS (
  SELECT * REPLACE (nullif(trim(country, {_CHARACTERS}), '') AS country,
                    nullif(trim(category, {_CHARACTERS}), '') AS category) FROM tourism_ratings),
countries AS (SELECT country AS usual, lower(country) AS key FROM trimmed GROUP BY country
              QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, country) = 1),
categories AS (SELECT category AS usual, lower(category) AS key FROM trimmed GROUP BY category
               QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, category) = 1)
SELECT DISTINCT rating_id, site_name, a.usual AS country, b.usual AS category, rating, visitors,
       rated_at
FROM trimmed LEFT JOIN countries a ON a.key = lower(country)
             LEFT JOIN categories b ON b.key = lower(category)
WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating)"""
