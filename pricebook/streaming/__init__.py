"""Structured Streaming versions of valuation, ingestion and weekly accuracy.

Each job reads a folder of Parquet files as a stream with the table's declared
schema and writes through ``foreachBatch``.  Every micro-batch writes its own
``batch_id=N`` partition with dynamic partition overwrite, so a batch that is
replayed after a failure replaces its own output instead of adding to it;
together with the checkpointed source offsets this gives exactly-once
results across stops and restarts.

Deduplication of repeated rows uses Spark's stateful ``dropDuplicates``,
whose keys live in the partitioned, checkpointed state store (set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider when
the key set outgrows memory):

* every request id is kept in state, as a request may be retried at any time;
* listings and predictions are forgotten some time after they arrived (61 and
  21 days by default).

Time is counted from the arrival of a row, not from the time it carries.  So no
row is ever too late to be processed, however old it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.config import DEFAULT_CONFIG, PricingConfig
from pricebook.operators import reports as R
from pricebook.operators import valuation as V
from pricebook.sources.schemas import LISTINGS, PREDICTIONS, REQUESTS


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _source(spark: SparkSession, schema, source: str, files_per_batch: int | None) -> DataFrame:
    """A file stream over a landing folder, a pattern, or one file.

    Without ``files_per_batch``, all files that have arrived form one batch, so
    their order does not make rows late.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if found and len(found) == 1 and found[0].isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str):
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _drop_repeats(stream: DataFrame, keys: list[str], remembered: str) -> DataFrame:
    """One row for all that arrive with the same ``keys`` within the time ``remembered`` after the first."""
    return stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remembered) \
        .dropDuplicatesWithinWatermark(keys).drop("_arrived")


def stream_value_requests(spark: SparkSession, source: str, book: DataFrame, city_factors: DataFrame,
                          out: str, checkpoint: str, files_per_batch: int | None = 1,
                          cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quote requests as they arrive; each request id is quoted or rejected once.

    Returns the quotes written so far.  Rejected requests with their reason
    are in ``out/rejected``.
    """
    stream = _source(spark, REQUESTS, source, files_per_batch).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        priced = V.price_requests(V.validate_requests(batch, cfg), book, city_factors, cfg).persist()
        quotes, rejected = V.value_requests(batch, book, city_factors, cfg, priced)
        _write_batch(quotes, f"{out}/quotes", batch_id)
        _write_batch(rejected, f"{out}/rejected", batch_id)
        priced.unpersist()

    _run(stream, handle, checkpoint)
    return spark.read.parquet(f"{out}/quotes").drop("batch_id")


def stream_ingest_listings(spark: SparkSession, source: str, geo: DataFrame, out: str, checkpoint: str,
                           files_per_batch: int | None = 1, remembered: str = "61 days",
                           cfg: PricingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Validate crawled listings as they arrive; accepted rows to ``out/listings``, failures quarantined.

    Exact repeats (same id and crawl time) are dropped if they arrive within the
    time ``remembered``.
    """
    from pricebook.plans import check_listings
    stream = _drop_repeats(_source(spark, LISTINGS, source, files_per_batch)
                           .withColumn("price", F.when(~F.isnan("price"), F.col("price"))),
                           ["id", "create_time"], remembered)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_listings(batch, geo, cfg).persist()
        _write_batch(checked.filter(F.col("failed_rule").isNull()).drop("failed_rule"),
                     f"{out}/listings", batch_id)
        _write_batch(checked.filter(F.col("failed_rule").isNotNull()).drop("province"),
                     f"{out}/quarantine", batch_id)
        checked.unpersist()

    _run(stream, handle, checkpoint)
    return spark.read.parquet(f"{out}/listings").drop("batch_id")


def daily_counts(scored: DataFrame) -> DataFrame:
    """Predictions and hits per calendar day."""
    return scored.groupBy(F.to_date("created_on").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("hit")).alias("hits"))


def weekly_from_daily(daily: DataFrame) -> DataFrame:
    """Weekly bins from the first day with predictions, empty bins included."""
    d = daily.groupBy("day").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).filter(F.col("n") > 0)
    start = d.agg(F.min("day").alias("_start"))
    binned = d.crossJoin(F.broadcast(start)).withColumn("_bin", F.floor(F.datediff("day", "_start") / 7).cast("int"))
    counts = binned.groupBy("_bin").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    grid = binned.agg(F.min("_start").alias("_start"), F.max("_bin").alias("_last")).select(
        "_start", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("_bin"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    hits = F.coalesce(F.col("hits"), F.lit(0)).cast("long")
    return grid.join(counts, "_bin", "left").select(
        F.date_add("_start", (F.col("_bin") + 1) * 7).alias("week_end"), n.alias("n"), hits.alias("hits"),
        F.when(n > 0, hits / n).alias("hit_rate")).orderBy("week_end")


def stream_weekly_accuracy(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = 1, remembered: str = "21 days", before="2019-07-01") -> DataFrame:
    """Weekly hit rate maintained as predictions arrive; repeats counted once.

    Each micro-batch adds per-day partial counts; the weekly table is derived
    from those day totals, so late rows land in their own week.
    """
    stream = _drop_repeats(_source(spark, PREDICTIONS, source, files_per_batch)
                           .filter(F.col("created_on") < F.lit(before).cast("timestamp")),
                           ["id", "created_on"], remembered)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = R.score_accuracy(batch).select("created_on", "hit")
        _write_batch(daily_counts(scored), f"{out}/daily", batch_id)

    _run(stream, handle, checkpoint)
    return weekly_from_daily(spark.read.parquet(f"{out}/daily").drop("batch_id"))
