"""The stream of campaign conversions against plain Python, for several batches and a restart."""

import datetime as dt
import random

import pytest

from starforge.schemas import FEEDS
from starforge.streaming.conversions import conversions_result, stream_conversions

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def feeds():
    draw, start = random.Random(8), dt.datetime(2024, 1, 1)
    links = sorted((str(start + dt.timedelta(hours=draw.randint(0, 400))), f"C{draw.randint(1, 3)}", f"o{draw.randint(1, 60)}",
                    draw.choice([0, 1, None])) for _ in range(150))
    links += links[-2:]
    headers = sorted(((f"o{draw.randint(1, 60)}", "u1", "7days", None, start + dt.timedelta(hours=draw.randint(0, 420)))
                      for _ in range(150)), key=lambda r: r[4])
    expected = []
    for at, campaign, order, availed in links:
        time = dt.datetime.fromisoformat(at)
        hits = [h for h in headers if h[0] == order and dt.timedelta(0) <= h[4] - time <= DAY]
        expected += [(order, campaign, availed, time, h[1], h[4]) for h in hits] or [(order, campaign, availed, time, None, None)]
    return links, headers, sorted(expected, key=str)


def _land(spark, rows, name, folder, parts):
    size = -(-len(rows) // 6)
    for number in parts:
        df = spark.createDataFrame(rows[number * size:(number + 1) * size], FEEDS[name])
        df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("steps", [[range(6)], [range(2), range(2, 6)]])
def test_batches_and_restarts_give_the_same_rows(spark, tmp_path, feeds, steps):
    links, headers, expected = feeds
    paths = {name: str(tmp_path / name) for name in ("campaign_links", "order_headers", "out", "checkpoint")}
    for parts in steps:
        _land(spark, links, "campaign_links", paths["campaign_links"], parts)
        _land(spark, headers, "order_headers", paths["order_headers"], parts)
        stream_conversions(spark, *paths.values(), files_per_batch=1)
    found = conversions_result(spark, paths["campaign_links"], paths["out"])
    assert sorted(map(tuple, found.collect()), key=str) == expected
