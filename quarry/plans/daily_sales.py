"""The sales report per area, kept current by a daily run over landed order batches.

The same line can be delivered again in a later batch, even months later, and counts once. So the
state keeps a 128-bit digest of every line counted, the orders seen in each area, and what each run
added to the areas' figures. A run compares its own new lines with the digests, and the report adds
up the figures, a few rows per run. Everything that a run adds is stored in one step together with
the names of its batches, so a run that fails has added nothing and the next one takes them again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry import schemas
from quarry.functions.columns import AMOUNT, record_fingerprint
from quarry.operators.aggregate import sum_product
from quarry.operators.combine import union_all
from quarry.operators.dedup import DIGEST_COLUMNS
from quarry.sources import increments
from quarry.sources.loads import load_order_batches
from quarry.sources.publish import HadoopFileSystem, publish

REPORT_FILE = "area_sales.csv"
#: Parts of the state: batches taken, lines counted, orders of each area, and figures to add up.
BATCH, LINE, ORDER, FIGURES = "batch", "line", "order", "figures"
STATE = StructType().add("_digest_a", "long").add("_digest_b", "long").add("id", "long") \
    .add("area_id", "long").add("orders", "long").add("n_lines", "long") \
    .add("total_amount", AMOUNT) \
    .add("batch", "string")


def _state(spark: SparkSession, state_dir: str, part: str) -> DataFrame:
    folder = f"{state_dir}/sales"
    paths = [f"{path}/part={part}" for path in increments.completed(spark, folder)]
    paths = [path for path in paths if HadoopFileSystem(spark, folder).exists(path)]
    # With nothing stored yet, the limit tells the planner so, and it leaves out joins with the state.
    return spark.read.schema(STATE).parquet(*paths) if paths \
        else spark.createDataFrame([], STATE).limit(0)


def _unseen(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` are not in ``known``. The new rows are few beside it, so it is reduced to
    what they share with it before they are compared."""
    known = known.select(*keys)
    return rows.join(known.join(rows.select(*keys), keys, "left_semi"), keys, "left_anti")


def add_batches(lines: DataFrame, batches: list[str], state_dir: str) -> None:
    """Count the lines of new batches that no earlier run has counted."""
    spark = lines.sparkSession
    given = lines.select(*schemas.ORDER_LINE_FILE.names)
    # The digest stands for the whole line; beside it, only what the figures need is moved.
    given = given.select("id", "area_id", "price", "quantity", *record_fingerprint(given)).distinct()
    new = _unseen(given, _state(spark, state_dir, LINE), DIGEST_COLUMNS) \
        .persist(StorageLevel.DISK_ONLY)
    in_areas = new.where(F.col("area_id").isNotNull())
    orders = _unseen(in_areas.select("area_id", "id").distinct(), _state(spark, state_dir, ORDER),
                     ["area_id", "id"]).persist(StorageLevel.DISK_ONLY)
    figures = union_all([
        in_areas.groupBy("area_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                        sum_product("price", "quantity").alias("total_amount")),
        orders.groupBy("area_id").agg(F.count(F.lit(1)).alias("orders"))])
    taken = spark.createDataFrame([(batch,) for batch in batches], "batch string")
    try:
        # Stored first: the parts below run side by side, and each would compute them for itself.
        for stored in (new, orders):
            stored.count()
        increments.add(union_all([
            spark.createDataFrame([], STATE), taken.withColumn("part", F.lit(BATCH)),
            new.select(*DIGEST_COLUMNS).withColumn("part", F.lit(LINE)),
            orders.withColumn("part", F.lit(ORDER)),
            figures.withColumn("part", F.lit(FIGURES))]), f"{state_dir}/sales", partition_by=["part"])
    finally:
        new.unpersist()
        orders.unpersist()


def area_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Orders, lines and amount of each area over all batches taken, by area."""
    return _state(spark, state_dir, FIGURES).groupBy("area_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(STATE[c].dataType).alias(c)
          for c in ("orders", "n_lines", "total_amount")]).orderBy("area_id")


def refresh(spark: SparkSession, landing_dir: str, state_dir: str, report_dir: str) -> list[str]:
    """Take the landed batches (``batch_date=<day>`` folders of CSV files) that no earlier run took,
    publish the report, and return their days. Records that do not parse go to
    ``<state>/quarantine``, by batch."""
    known = {row.batch for row in _state(spark, state_dir, BATCH).select("batch").collect()}
    landed = [path.rsplit("/", 1)[-1] for path in HadoopFileSystem(spark, landing_dir).list(landing_dir)]
    new = sorted({name.partition("=")[2] for name in landed if name.startswith("batch_date=")} - known)
    if new:
        loaded = load_order_batches(spark, landing_dir, f"{state_dir}/orders",
                                    f"{state_dir}/quarantine", new)
        add_batches(loaded.where(F.col("batch_date").isin(new)), new, state_dir)
    publish(area_sales(spark, state_dir), report_dir, single_file_name=REPORT_FILE,
            order_by=[F.asc("area_id")])
    return new
