"""Streaming jobs: de-duplicated activity feed, daily campaign activity, closed giving by year.

Sources are file streams with the fixed canonical schema. Each micro-batch is
handled in ``foreachBatch`` and writes its output to its own ``epoch=<id>``
folder with overwrite, so a replayed batch after a stop replaces its own
output and nothing is counted twice. Readers combine the epoch folders.

De-duplication needs no watermark, so no row is ever dropped for arriving
late: a batch is first made distinct (copies collapse map-side), then
anti-joined, nulls equal to nulls, with the rows earlier epochs kept. That
lookup reads only earlier rows inside the batch's sync-time range, which the
Parquet scan prunes by row-group statistics; repeats arrive shortly after
the rows they copy, so the range stays narrow.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from donorscope.operators.gaps import fill_period_gaps
from donorscope.operators.literals import literal_frame
from donorscope.plans.churches import SEGMENTS, SERIES_TOTAL, closed_gifts_with_accounts
from donorscope.sources.schemas import SCHEMAS

TRACKING_COLUMNS = tuple(f.name for f in SCHEMAS["tracking"].fields)
TRACKING_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["tracking"].fields)


def file_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files with the table's fixed schema (no inference).

    ``path`` is a folder that files land in, or a glob pattern.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(data_dir: str, table: str) -> str:
    """A glob matching ``<table>.parquet`` in ``data_dir``, whether it is one file or a folder."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _epochs_before(spark: SparkSession, table_path: str, epoch_id: int, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(table_path).where(F.col("epoch") < epoch_id).drop("epoch")
    except AnalysisException:
        return literal_frame(spark, [], schema)


def new_distinct_rows(batch: DataFrame, table_path: str, epoch_id: int) -> DataFrame:
    """Rows of ``batch`` that neither repeat each other nor a row kept by an earlier epoch.

    The batch's time range is collected as text, since Python datetimes would shift it by the driver's time zone.
    """
    spark = batch.sparkSession
    distinct = batch.select(*TRACKING_COLUMNS).dropDuplicates()
    bounds = distinct.agg(F.min("synced_at").cast("string").alias("lo"), F.max("synced_at").cast("string").alias("hi")).first()
    if bounds["lo"] is None:
        return distinct
    seen = (_epochs_before(spark, table_path, epoch_id, TRACKING_DDL)
            .where(F.col("synced_at").between(*(F.lit(bounds[b]).cast("timestamp_ntz") for b in ("lo", "hi")))))
    same = None
    for c in TRACKING_COLUMNS:
        cond = distinct[c].eqNullSafe(seen[c])
        same = cond if same is None else same & cond
    return distinct.join(seen, same, "left_anti")


def start_tracking_dedup(stream: DataFrame, table_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each distinct activity row once to the table at ``table_path``."""
    base = table_path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        new_distinct_rows(batch, base, epoch_id).write.mode("overwrite").parquet(f"{base}/epoch={epoch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    return _run(writer, available_now)


def read_tracking_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    """The de-duplicated activity rows kept so far."""
    return _epochs_before(spark, table_path, 2**62, TRACKING_DDL).select(*TRACKING_COLUMNS)


def daily_activity_counts(events: DataFrame) -> DataFrame:
    """Rows per (campaign, calendar day of activity, activity) for events with both set."""
    keyed = events.where(F.col("campaign_id").isNotNull() & F.col("activity_date").isNotNull())
    return keyed.groupBy("campaign_id", F.to_date("activity_date").alias("activity_day"), "activity").agg(
        F.count(F.lit(1)).alias("events"))


def start_daily_activity(stream: DataFrame, table_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-campaign daily activity counts from the feed, repeated rows counted once.

    ``table_path`` holds two folders: ``rows`` (the distinct rows each epoch
    added) and ``counts`` (each epoch's counts of those rows). Both are
    derived from the same anti-join, which ignores the epoch being written,
    so a replay rewrites both identically.
    """
    base = table_path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows_path = f"{base}/rows/epoch={epoch_id}"
        new_distinct_rows(batch, f"{base}/rows", epoch_id).write.mode("overwrite").parquet(rows_path)
        added = batch.sparkSession.read.parquet(rows_path)
        daily_activity_counts(added).write.mode("overwrite").parquet(f"{base}/counts/epoch={epoch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    return _run(writer, available_now)


def _epoch_writer(table_path: str, partial):
    base = table_path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{base}/epoch={epoch_id}")
    return write


def _read_partials(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(table_path)
    except AnalysisException:
        return literal_frame(spark, [], schema)


def read_daily_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily activity table: partial counts of all committed micro-batches added per key."""
    partials = _read_partials(spark, f"{table_path.rstrip('/')}/counts",
                              "campaign_id string, activity_day date, activity string, events bigint")
    return partials.groupBy("campaign_id", "activity_day", "activity").agg(
        F.sum("events").cast("long").alias("events"))


def start_closed_giving(stream: DataFrame, account: DataFrame, table_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep closed giving per year and church segment current as gift rows arrive.

    Each micro-batch of gifts is joined to the static account table exactly as
    the batch analysis does, and its per-year sums are written as a partial.
    """
    def partial(batch: DataFrame) -> DataFrame:
        closed = closed_gifts_with_accounts(batch, account)
        church = F.col("is_church")
        return closed.groupBy("year").agg(
            F.sum("amount").alias("total"),
            F.sum(F.when(church, F.col("amount"))).alias("church"),
            F.sum(F.when(~church, F.col("amount"))).alias("not_church"))

    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path)
              .foreachBatch(_epoch_writer(table_path, partial)))
    return _run(writer, available_now)


def read_closed_giving(spark: SparkSession, table_path: str) -> DataFrame:
    """Closed giving by year from the committed partials, over a gap-free year range."""
    partials = _read_partials(spark, table_path,
                              "year int, total decimal(38,2), church decimal(38,2), not_church decimal(38,2)")
    series = partials.groupBy("year").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast(SERIES_TOTAL).alias(c) for c in SEGMENTS])
    return fill_period_gaps(series, "year", list(SEGMENTS))
