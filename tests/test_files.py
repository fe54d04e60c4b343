import datetime as dt
import math
import re

import pytest
from cardflow.schemas import TX_REQUESTS
from cardflow.session import fresh_dir
from cardflow.sources.requests import read_raw, write_raw

UTC = dt.timezone.utc


def archive_lines(spark, n_days=3, per_day=25):
    rows = [(dt.date(2024, 1, d + 1), f'{{"n": {d * 100 + i}}}') for d in range(n_days) for i in range(per_day)]
    rows += [(None, "")]
    return spark.createDataFrame(rows, "dt date, line string")


def by_name(df):
    """Lines of each day in the order of file name and line number."""
    days = {}
    for r in sorted(df.collect(), key=lambda r: (r["object_key"], r["line_no"])):
        days.setdefault(r["dt"], []).append(r["line"])
    return days


def test_raw_copies_round_trip_every_byte(spark):
    root = fresh_dir(spark, "raw")
    t = dt.datetime(2024, 1, 1, 23, 59, 59, 123456, tzinfo=UTC)
    bodies = [None, "", '{"d": "кава\\n"}', "line\nbreak\r\nand tab\t", " padded ", "emoji 🍕 \\u0041"]
    df = spark.createDataFrame([(i, t + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)], TX_REQUESTS)
    write_raw(df, root)
    back = {r["request_seq"]: r for r in read_raw(spark, root).collect()}
    for r in df.collect():
        assert back[r["request_seq"]]["body"] == r["body"]
        assert back[r["request_seq"]]["received_at"] == r["received_at"]
    assert str(back[0]["dt"]) == "2024-01-01" and str(back[1]["dt"]) == "2024-01-02"
