"""Streaming extraction and run monitoring over collected pages.

Pages arrive as parquet files in a landing folder (the collection store
drops one file per delivery batch).  Every job here is a Structured
Streaming query with its progress in a checkpoint folder, so a stopped or
failed query resumes where it left off:

* ``start_extract_stream``: the batch extraction plan, unchanged, run as a
  streaming query.  Repeated deliveries of a page are removed by streaming
  deduplication on ``page_id`` (the ids seen so far live in the state
  store), pages join the static catalog, and rows go to a parquet file sink,
  whose commit log makes each row appear exactly once.
* ``start_run_quality_stream``: running counts per fetch date, kept as
  streaming aggregation state and rewritten in full after every batch.
* ``start_daily_page_stream``: pages per retailer and fetch day; a day is
  closed once the event-time watermark passes it plus the lateness
  allowance, and pages arriving after that are dropped.
* ``start_late_page_stream``: sets exactly those late pages aside, once each, so
  that they can be reprocessed in batch; ``late_page_report`` counts them.

For a large set of page ids use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps the state
on local disk with the checkpoint as its durable copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens.defaults import KEYWORD, RENDERED_HOST_MARKERS
from pricelens.functions.numbers import utc_date
from pricelens.operators import extract as X
from pricelens.sources.catalog import source_catalog

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("rendered_text", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def page_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pages as a stream from the parquet files of ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(
    writer,
    available_now: bool,
    interval: str | None,
    spark: SparkSession,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its state-store partition count.

    A stateful query takes its partition count from the session when it
    first starts and keeps it in the checkpoint; the query copies the
    session's settings at start, so the session value is restored at once.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_extract_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
    keyword: str = KEYWORD,
    markers: Sequence[str] = RENDERED_HOST_MARKERS,
) -> StreamingQuery:
    """Append raw listing rows of newly arrived pages to the parquet table at ``out_dir``.

    The final table equals the batch extraction over every page that has
    arrived, whatever the batch boundaries: a redelivered page adds nothing,
    late pages are included.
    """
    pages = X.claimed_pages(page_stream(spark, landing_dir, max_files_per_trigger), catalog)
    listings = X.extract_listings(
        X.scanned_sources(catalog, X.page_candidates(pages, keyword, markers))
    )
    writer = (
        listings.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, interval, spark, state_partitions)


def _sources_per_url(catalog: DataFrame) -> DataFrame:
    """Number of enabled sources claiming each URL (a small static table)."""
    return (
        source_catalog(catalog)
        .where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("sources"))
    )


def run_quality_facts(
    pages: DataFrame,
    catalog: DataFrame,
    keyword: str = KEYWORD,
    markers: Sequence[str] = RENDERED_HOST_MARKERS,
) -> DataFrame:
    """Per distinct page: fetch date, whether a catalog page failed, and its listing rows.

    A page read by several sources contributes its rows once per source, as
    the extraction does.
    """
    cands = X.page_candidates(pages, keyword, markers)
    matched = cands.join(_sources_per_url(catalog), "url", "left")
    kept = F.size(F.filter(F.col("cands"), lambda c: c["keep"]))
    return matched.select(
        "page_id",
        utc_date(F.col("fetched_at")).alias("fetched_on"),
        (F.col("sources").isNotNull() & F.col("reason").isNotNull()).alias("failed"),
        F.when(F.col("sources").isNotNull() & F.col("reason").isNull(), F.col("sources") * kept)
        .otherwise(F.lit(0))
        .alias("rows"),
    )


def run_quality(facts: DataFrame) -> DataFrame:
    """Pages, failed catalog pages and listing rows per fetch date."""
    return facts.groupBy("fetched_on").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("failed").alias("failed"),
        F.sum("rows").cast("long").alias("rows"),
    )


def start_run_quality_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-date run counts up to date as pages arrive; the table at ``out_dir`` is replaced
    with the current counts after every batch (an idempotent write, so a replayed batch is harmless).
    """
    pages = page_stream(spark, landing_dir, max_files_per_trigger)
    counts = run_quality(run_quality_facts(pages, catalog))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, interval, spark, state_partitions)


def start_daily_page_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Pages per retailer and fetch day, each day written once it closes.

    The watermark trails the latest fetch time by ``lateness``; a day closes
    when the watermark passes its end, and pages of a closed day that arrive
    later are dropped.  Repeated deliveries are removed within the watermark.
    """
    retailers = (
        source_catalog(catalog)
        .where(F.col("url").isNotNull())
        .select("url", "retailer_id", "retailer")
        .distinct()
    )
    pages = (
        page_stream(spark, landing_dir, max_files_per_trigger)
        .select("page_id", "url", "fetched_at")
        .withWatermark("fetched_at", lateness)
        .dropDuplicatesWithinWatermark(["page_id"])
    )
    counted = (
        pages.join(retailers, "url", "inner")
        .groupBy(F.window("fetched_at", "1 day"), "retailer_id", "retailer")
        .agg(F.count(F.lit(1)).alias("pages"))
        .select(
            "retailer_id",
            "retailer",
            utc_date(F.col("window.start")).alias("fetched_on"),
            "pages",
        )
    )
    writer = (
        counted.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, interval, spark, state_partitions)


def arrived_late(allowance_days: int = 1) -> Column:
    """Whether a page arrived once its UTC fetch day was closed: ``allowance_days`` after the day's end."""
    day = 86_400_000_000
    closes = (F.floor(F.unix_micros("fetched_at") / day) + 1 + allowance_days) * day
    return F.unix_micros("ingested_at") >= closes


def start_late_page_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    allowance_days: int = 1,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each late page of a catalog source, whole and once, to the parquet table at ``out_dir``.

    Lateness is decided by the page's own times, not by a watermark, so it depends
    neither on batch boundaries nor on restarts.  Only late pages enter the state that
    removes redelivered ones.
    """
    urls = source_catalog(catalog).where(F.col("url").isNotNull()).select("url").distinct()
    late = page_stream(spark, landing_dir, max_files_per_trigger).where(arrived_late(allowance_days))
    writer = (
        late.join(urls, "url", "left_semi")
        .dropDuplicates(["page_id"])
        .select(*PAGES_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, interval, spark, state_partitions)


def late_page_report(late_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Late pages per retailer and UTC fetch day; a page counts once for each retailer that claims it."""
    claims = source_catalog(catalog).where(F.col("url").isNotNull()).select("url", "retailer_id").distinct()
    return (
        late_pages.select("url", utc_date(F.col("fetched_at")).alias("fetched_on"))
        .join(claims, "url")
        .groupBy("retailer_id", "fetched_on")
        .agg(F.count(F.lit(1)).alias("late_pages"))
    )
