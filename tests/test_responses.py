"""Unreadable responses. Every body here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import responses, shop, weather

AT = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(("source", "good", "bad"), [
    ("order_payloads", ['{"orders": []}', '{"message": "x", "orders": [{"order_id": "1"}]}'], ["[]", '{"orders": null}', "{}"]),
    ("country_payloads", ["[]", '[{"cca3": "EST"}]'], ["{}", "null"]),
    ("position_payloads", ['{"timestamp": 1, "iss_position": {"latitude": "1", "longitude": "2"}}'],
     ['{"timestamp": 1, "iss_position": {"latitude": "1"}}', '{"iss_position": {"latitude": "1", "longitude": "2"}}']),
    ("position_weather_payloads", ["{}", '{"current": null}'], ["[1]", "3"]),
])
def test_reasons(spark, source, good, bad):
    bodies = [(b, None) for b in good] + [(b, "wrong_shape") for b in bad]
    bodies += [(None, "empty"), (" \n", "empty"), ('{"orders": [{"order_id": "1"', "not_json"), ("oops", "not_json")]
    rows = [(i, AT, 200, b) for i, (b, _) in enumerate(bodies)] + [(len(good), AT, 200, bad[0]), (99, AT, 503, None)]
    df = spark.createDataFrame(rows, "payload_id long, fetched_at timestamp, http_status int, body string")
    got = sorted((int(r["response_key"]), r["reason"]) for r in responses.unreadable_responses(df, source).collect())
    assert got == [(i, r) for i, (_, r) in enumerate(bodies) if r]


ORDER = '{"order_id": "1", "quantity": 2}'


@pytest.mark.parametrize(("body", "loaded"), [
    (f'{{"orders": [{ORDER}]}}', True),
    (f' {{"orders": [{ORDER}]}}\n', True),
    (f'{{"orders": [], "orders": [{ORDER}]}}', True),
    (f'{{"orders": [{ORDER}]}} {{"or', False),
    (f'{{"orders": [{ORDER}]}}, 2', False),
    (f'{{"orders": [{ORDER}]}}] [2', False),
    (f'{{"orders": [{ORDER}]}}'.replace('"', "'"), False),
    ('{"orders": [{"order_id": "1", "quantity": NaN}]}', False),
])
def test_orders_are_loaded_or_listed(spark, body, loaded):
    df = spark.createDataFrame([(1, AT.date(), AT, 200, body)],
                               "payload_id long, request_date date, fetched_at timestamp, http_status int, body string")
    assert shop.flatten_orders(df).count() == loaded
    assert responses.unreadable_responses(df, "order_payloads").count() == (not loaded)


def test_countries_are_loaded_or_listed(spark):
    bodies = ['[{"cca3": "EST"}]', '{"cca3": "EST"}', '[{"cca3": "EST"}] [', "null"]
    df = spark.createDataFrame([(i, AT, 200, b) for i, b in enumerate(bodies)],
                               "payload_id long, fetched_at timestamp, http_status int, body string")
    assert weather.country_elements(df).count() == 1
    assert responses.unreadable_responses(df, "country_payloads").count() == 3


def test_quarantine_keeps_bodies_and_counts(spark, root, tmp_path):
    listed = responses.response_quarantine(spark, f"{root}/sf0.01", str(tmp_path / "q"))
    assert listed.columns == ["source_table", "response_key", "fetched_at", "reason"] and listed.count() > 0
    assert spark.read.parquet(str(tmp_path / "q/counts")).selectExpr("sum(count)").first()[0] == listed.count()
