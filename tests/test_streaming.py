"""Streaming jobs over small landing folders that receive several files: results
match the batch jobs, and a restart from the checkpoint neither loses nor repeats
rows."""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from starforge.plans import orders
from starforge.schemas import FEEDS
from starforge.streaming import headers as H
from tests.helpers import rows_of


def landing():
    return tempfile.mkdtemp(prefix="starforge-stream-")


def header_rows():
    """Made-up header deliveries: three load hours, a late row, a repeat, a NULL date."""
    base = dt.datetime(2024, 1, 20, 10)
    return [
        ("o1", "u1", "7days", "2024-01-19 09:00:00", base),
        ("o2", "u2", "7 days", "2024-01-20 09:30:00", base),
        ("o3", "u1", "3days", "2024-01-01 08:00:00", base + dt.timedelta(hours=1)),
        ("o2", "u2", "7 days", "2024-01-20 09:30:00", base + dt.timedelta(hours=1)),
        ("o4", None, None, None, base + dt.timedelta(hours=1)),
        ("o5", "u3", "2days", "2024-01-08 00:00:00", base + dt.timedelta(hours=2)),
        ("o6", "u3", "2days", "2024-01-29 12:00:00", base + dt.timedelta(hours=2)),
        ("o7", "u4", "1days", "2024-01-10 12:00:00", base + dt.timedelta(hours=3)),
    ]


def write_hour_files(folder, rows, hours, start=0):
    """One Parquet file per load hour, written oldest first."""
    frame = pd.DataFrame(rows, columns=[f.name for f in FEEDS["order_headers"].fields])
    for i, hour in enumerate(hours, start):
        part = frame[frame["loaded_at"] == hour]
        path = os.path.join(folder, f"hour-{i:03d}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_header_stream_restarts_without_loss_or_repeat(spark):
    rows = header_rows()
    hours = sorted({r[4] for r in rows})
    src, out, ck = landing(), landing(), landing()
    write_hour_files(src, [r for r in rows if r[4] in hours[:2]], hours[:2])
    H.stream_order_headers(spark, src, out, ck, files_per_batch=1)
    first = spark.read.parquet(out).count()
    extra = [r for r in rows if r[4] in hours[2:]]
    frame = pd.DataFrame(extra, columns=[f.name for f in FEEDS["order_headers"].fields])
    for i, hour in enumerate(hours[2:], start=2):
        frame[frame["loaded_at"] == hour].to_parquet(os.path.join(src, f"hour-{i:03d}.parquet"),
                                                     index=False, coerce_timestamps="us")
    H.stream_order_headers(spark, src, out, ck, files_per_batch=1)
    H.stream_order_headers(spark, src, out, ck, files_per_batch=1)
    got = spark.read.parquet(out)
    want = orders.order_headers_clean(spark.createDataFrame(rows, FEEDS["order_headers"]))
    assert first == 5
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_watermark_stream_matches_replay(spark):
    rows = header_rows()
    hours = sorted({r[4] for r in rows})
    src, out, ck = landing(), landing(), landing()
    write_hour_files(src, rows, hours)
    H.stream_weekly_orders(spark, src, out, ck, files_per_batch=1)
    streamed = H.weekly_orders_result(spark, out)
    replay = H.weekly_orders_with_watermark(spark.createDataFrame(rows, FEEDS["order_headers"]))
    assert rows_of(streamed.collect()) == rows_of(replay.collect())
    weeks = {r.week_start for r in replay.collect()}
    # The row of 2024-01-01 arrives after the watermark passed its week; it is dropped.
    assert dt.datetime(2024, 1, 1) not in weeks


def test_load_count_stream_matches_batch(spark):
    rows = header_rows()
    hours = sorted({r[4] for r in rows})
    src, out, ck = landing(), landing(), landing()
    write_hour_files(src, rows, hours)
    H.stream_hourly_load_counts(spark, src, out, ck, files_per_batch=1)
    streamed = H.hourly_load_counts_result(spark, out)
    batch = H.hourly_load_counts(spark.createDataFrame(rows, FEEDS["order_headers"]))
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    late = {r.loaded_at: r.late_rows for r in batch.collect()}
    assert late[hours[1]] == 1


def test_load_hours_may_arrive_in_any_order_and_after_a_restart(spark):
    rows = header_rows()
    hours = sorted({r[4] for r in rows}, reverse=True)
    src, out, ck = landing(), landing(), landing()
    write_hour_files(src, rows, hours[:1])
    H.stream_hourly_load_counts(spark, src, out, ck, files_per_batch=1)
    write_hour_files(src, rows, hours[1:], start=1)
    H.stream_hourly_load_counts(spark, src, out, ck, files_per_batch=1)
    batch = H.hourly_load_counts(spark.createDataFrame(rows, FEEDS["order_headers"]))
    assert rows_of(H.hourly_load_counts_result(spark, out).collect()) == rows_of(batch.collect())


def test_order_dimension_stream_replaces_rows_of_late_headers(spark):
    """Made-up orders: o1 and o2 have lines; o2's header arrives late, o3 has no lines."""
    from starforge.streaming import orders as O
    lines = spark.createDataFrame([("o1", "P", "1Pieces", "PRODUCT00001", "1.00"),
                                   ("o2", "P", "2Pieces", "PRODUCT00001", "1.00")],
                                  ", ".join(f"{c} string" for c in orders.LINE_COLUMNS))
    links = spark.createDataFrame([(None, "C1", "o1", 1)], FEEDS["campaign_links"]).select(
        F.col("transaction_date").cast("timestamp_ntz"), "campaign_id", "order_id", "availed")
    delays = spark.createDataFrame([("o2", 3), ("o3", 1)], "order_id string, delay_in_days long")
    base = dt.datetime(2024, 2, 1, 8)
    rows = [("o1", "u1", "2days", "2024-01-31 10:00:00", base),
            ("o3", "u2", "1days", "2024-01-31 11:00:00", base),
            ("o2", "u1", "5days", "2024-01-25 10:00:00", base + dt.timedelta(hours=1))]
    src, out, ck = landing(), landing(), landing()
    write_hour_files(src, rows, sorted({r[4] for r in rows}))
    O.stream_order_dimension(spark, src, out, ck, delays, links, lines, files_per_batch=1,
                             buckets=4)
    got = {tuple(r) for r in O.order_dimension_result(spark, out).collect()}
    want = {tuple(r) for r in orders.order_dimension(
        orders.order_headers_clean(spark.createDataFrame(rows, FEEDS["order_headers"])),
        delays, links, lines).collect()}
    assert got == want
    assert ("o2", "No", None, None, 3) not in got
