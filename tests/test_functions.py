"""Column functions and payload flatteners on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.dates import date_key, date_parts, date_text, utc_date, whole_seconds
from ledgerline.functions.numeric import mean_half_up, safe_ratio
from ledgerline.functions.text import hash_code, normalized, sequence_code, unsafe_to_underscore
from ledgerline.operators.flatten import flatten_position_readings, flatten_posts, flatten_users


def test_text_functions(spark):
    df = spark.createDataFrame([(" PR-1 ", 7, "a b/c")], "k string, n int, s string")
    r = df.select(normalized("k"), sequence_code("n", "SKU-", 4), unsafe_to_underscore("s"), hash_code("k", "n")).first()
    assert r[0] == "pr-1" and r[1] == "SKU-0007" and r[2] == "a_b_c"
    import hashlib
    assert r[3] == hashlib.md5(b" PR-1 |7").hexdigest()[:8].upper()


def test_date_functions(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30), dt.datetime(2024, 1, 1, 0, 30, tzinfo=dt.timezone(dt.timedelta(hours=3))))],
                               "d date, ts timestamp")
    r = df.select(date_key("d"), date_text("d"), date_text("d", "EEEE"), utc_date("ts"),
                  *[v.alias(k) for k, v in date_parts(F.col("d")).items()]).first()
    assert r[0] == 20241230 and r[1] == "20241230" and r[2] == "Monday"
    assert r[3] == dt.date(2023, 12, 31)  # 00:30 at +03:00 is the previous day in UTC
    assert r["iso_week"] == 1 and r["iso_weekday"] == 1 and r["is_weekend"] is False


def test_whole_seconds_and_numeric(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 59, 59, 900000), 5, 0)], "t timestamp_ntz, a int, b int")
    assert df.select(whole_seconds("t")).first()[0] == 1710035999
    assert df.select(safe_ratio("a", "b")).first()[0] == 0
    m = spark.createDataFrame([("1.005",), ("1.005",)], "x string").select(F.col("x").cast("decimal(10,3)").alias("x"))
    assert str(m.agg(mean_half_up("x", 2)).first()[0]) == "1.01"


def test_flatten_users_posts_positions(spark):
    users = spark.createDataFrame([('[{"id": 1, "name": "Leanne  Graham", "username": "Bret", "email": "l@x.org", '
                                    '"phone": "1-770", "address": {"city": "Gwenborough"}, "company": {"name": "Acme"}}]',)],
                                  "body string")
    u = flatten_users(users, with_phone=True).first()
    assert (u["user_id"], u["full_name"], u["city"], u["company_name"], u["phone"]) == (1, "Leanne Graham", "Gwenborough", "Acme", "1-770")
    posts = spark.createDataFrame([('[{"id": 49, "userId": 5, "title": "t", "body": "b"}, {"id": 51, "userId": 6, "title": "u", "body": "c"}]',)],
                                  "body string")
    assert [r["post_id"] for r in flatten_posts(posts, min_id=50).collect()] == [51]
    pos = spark.createDataFrame([('{"iss_position": {"latitude": "-51.2345", "longitude": "12.5"}, "timestamp": 1700000000}',)], "body string")
    reading = spark.createDataFrame([('{"iss_position": {"latitude": "-51.2345", "longitude": "12.5"}, "timestamp": 1700000000}',
                                      '{"current": {"temperature_2m": 3.25, "wind_speed_10m": 10.0}}')], "position_body string, body string")
    r = flatten_position_readings(pos, reading).first()
    assert str(r["latitude"]) == "-51.2345" and r["weather_code"] is None and str(r["temp_c"]) == "3.3"
    assert r["observation_time"] == dt.datetime(2023, 11, 14, 22, 13, 20)
