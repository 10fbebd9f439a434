"""Running area totals over order lines arriving as a stream.

A streaming aggregation keeps one state row per area (count and exact amount) in the
checkpoint; after every micro-batch the complete totals (one row per area, however large
the stream) are republished. A restart resumes from the checkpoint: no line is counted twice
or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators.aggregate import sum_product
from quarry.sources.publish import Publisher
from quarry.sources.tables import read_parquet_or_empty
from quarry.streaming.sources import run_to_end

TOTALS_SCHEMA = schemas.schema_from_text(
    "area_id BIGINT, n_lines BIGINT, total_amount DECIMAL(38,2)")


def running_area_totals(order_lines: DataFrame) -> DataFrame:
    """Line count and amount per area, over a stream or a table."""
    return (order_lines.where(F.col("area_id").isNotNull())
            .groupBy("area_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 sum_product("price", "quantity").alias("total_amount")))


def run_area_totals_stream(order_lines: DataFrame, totals_dir: str,
                           checkpoint_dir: str) -> DataFrame:
    """Process every available order-line file, keep totals current, return the totals."""
    spark: SparkSession = order_lines.sparkSession
    publisher = Publisher(spark)

    def publish_totals(batch: DataFrame, batch_id: int) -> None:
        publisher.publish(batch, totals_dir, fmt="parquet")

    query = (running_area_totals(order_lines).writeStream
             .outputMode("complete")
             .foreachBatch(publish_totals)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    run_to_end(query)
    return read_parquet_or_empty(spark, totals_dir, TOTALS_SCHEMA)
