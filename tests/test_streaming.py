"""Streaming jobs and the current-gift merge: restarts and repeated loads never double count."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from donorscope.plans import churches as CH
from donorscope.plans import gift_versions as GV
from donorscope.sources.schemas import SCHEMAS
from donorscope.streaming import feeds as S
from tests.conftest import assert_same_rows


def _arrow_schema(table):
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(SCHEMAS[table])


def _write_parts(frame: pd.DataFrame, table: str, folder: str, cuts: list[int], start: int = 0) -> None:
    bounds = [0, *cuts, len(frame)]
    for i in range(len(bounds) - 1):
        part = frame.iloc[bounds[i]:bounds[i + 1]]
        pq.write_table(pa.Table.from_pandas(part, schema=_arrow_schema(table), preserve_index=False),
                       os.path.join(folder, f"part-{start + i:03d}.parquet"))


def _frame(spark, data_dir, table):
    return spark.read.parquet(f"{data_dir}/{table}.parquet").toPandas()


def test_tracking_dedup_survives_restart(spark, sf0001):
    rows = _frame(spark, sf0001, "tracking")
    # Repeat a few rows shortly after themselves, across a file boundary too.
    rows = pd.concat([rows.iloc[:600], rows.iloc[590:600], rows.iloc[600:], rows.iloc[5:8]], ignore_index=True)
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_parts(rows.iloc[:1200], "tracking", src, [400, 800])
    stream = S.file_stream(spark, src, "tracking", max_files_per_trigger=1)
    S.start_tracking_dedup(stream, f"{out}/t", f"{out}/ck").awaitTermination()
    _write_parts(rows.iloc[1200:], "tracking", src, [], start=10)
    S.start_tracking_dedup(S.file_stream(spark, src, "tracking", 1), f"{out}/t", f"{out}/ck").awaitTermination()
    got = S.read_tracking_dedup(spark, f"{out}/t")
    want = spark.read.parquet(f"{sf0001}/tracking.parquet").distinct()
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, want.columns, [tuple(r) for r in want.collect()])


def test_rows_synced_long_before_earlier_batches_are_kept(spark, sf0001):
    rows = _frame(spark, sf0001, "tracking").sort_values("synced_at", kind="stable").reset_index(drop=True)
    old = rows.iloc[:30]
    # The oldest rows arrive again, and also for the first time, after the newest ones.
    late = pd.concat([rows.iloc[:10], rows.iloc[30:60]], ignore_index=True)
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_parts(pd.concat([old, rows.iloc[60:]], ignore_index=True), "tracking", src, [500])
    _write_parts(rows.iloc[30:60], "tracking", src, [], start=10)
    _write_parts(late, "tracking", src, [], start=20)
    S.start_tracking_dedup(S.file_stream(spark, src, "tracking", 1), f"{out}/t", f"{out}/ck").awaitTermination()
    got = S.read_tracking_dedup(spark, f"{out}/t")
    want = spark.read.parquet(f"{sf0001}/tracking.parquet").distinct()
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, want.columns, [tuple(r) for r in want.collect()])


def test_daily_activity_counts_each_row_once(spark, sf0001):
    rows = _frame(spark, sf0001, "tracking")
    rows = pd.concat([rows, rows.iloc[100:140]], ignore_index=True)
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_parts(rows.iloc[:1000], "tracking", src, [500])
    S.start_daily_activity(S.file_stream(spark, src, "tracking", 1), f"{out}/t", f"{out}/ck").awaitTermination()
    _write_parts(rows.iloc[1000:], "tracking", src, [400], start=10)
    S.start_daily_activity(S.file_stream(spark, src, "tracking", 1), f"{out}/t", f"{out}/ck").awaitTermination()
    got = S.read_daily_activity(spark, f"{out}/t")
    want = S.daily_activity_counts(spark.read.parquet(f"{sf0001}/tracking.parquet").distinct())
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, want.columns, [tuple(r) for r in want.collect()])


def test_closed_giving_stream_equals_batch(spark, sf0001):
    rows = _frame(spark, sf0001, "opportunity")
    account = spark.read.parquet(f"{sf0001}/account.parquet")
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_parts(rows.iloc[:400], "opportunity", src, [150, 300])
    S.start_closed_giving(S.file_stream(spark, src, "opportunity", 1), account, f"{out}/t", f"{out}/ck").awaitTermination()
    _write_parts(rows.iloc[400:], "opportunity", src, [], start=10)
    S.start_closed_giving(S.file_stream(spark, src, "opportunity", 1), account, f"{out}/t", f"{out}/ck").awaitTermination()
    got = S.read_closed_giving(spark, f"{out}/t")
    want = CH.closed_giving_by_year(CH.closed_gifts_with_accounts(spark.read.parquet(f"{sf0001}/opportunity.parquet"),
                                                                   account))
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, want.columns, [tuple(r) for r in want.collect()])


def test_gift_merge_converges_in_any_order(spark, sf0001):
    gifts = spark.read.parquet(f"{sf0001}/opportunity.parquet")
    early, late = gifts.orderBy("last_modified").limit(300), gifts.orderBy(gifts.last_modified.desc()).limit(400)
    one, two = tempfile.mkdtemp(), tempfile.mkdtemp()
    GV.merge_gift_versions(spark, one, early)
    first = GV.merge_gift_versions(spark, one, late)
    GV.merge_gift_versions(spark, two, late)
    GV.merge_gift_versions(spark, two, early)
    second = GV.merge_gift_versions(spark, two, early)
    want = GV.latest_versions(early.unionByName(late))
    rows = [tuple(r) for r in want.collect()]
    for got in (first, second):
        assert_same_rows([tuple(r) for r in got.collect()], got.columns, want.columns, rows)
    assert GV.current_version(spark, two) == 3


def test_latest_version_wins(spark):
    import datetime as dt
    rows = [("o1", "a", "10", None, "50%", "Pledged", dt.datetime(2024, 1, 1)),
            ("o1", "a", "12", None, "100%", "Closed Won", dt.datetime(2024, 2, 1)),
            ("o1", "a", "12", None, "100%", "Closed Won", dt.datetime(2024, 2, 1)),
            (None, "b", "1", None, None, "Posted", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, SCHEMAS["opportunity"])
    got = GV.latest_versions(df).collect()
    assert [(r.opportunity_id, r.amount, r.stage_name) for r in got] == [("o1", "12", "Closed Won")]


def test_replayed_epoch_replaces_its_own_output(spark, sf0001):
    # Running the same micro-batch twice under one epoch id, as after a stop mid-batch,
    # must leave the same tables as running it once.
    tracking = spark.read.parquet(f"{sf0001}/tracking.parquet")
    first, second = tracking.limit(900), tracking
    out = tempfile.mkdtemp()
    rows = f"{out}/rows"
    for epoch, batch in ((0, first), (1, second), (1, second)):
        S.new_distinct_rows(batch, rows, epoch).write.mode("overwrite").parquet(f"{rows}/epoch={epoch}")
    got = S.read_tracking_dedup(spark, rows)
    want = tracking.distinct()
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, want.columns, [tuple(r) for r in want.collect()])
