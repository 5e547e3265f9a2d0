"""Countries and weather: flattening, staging, the one-big-table mart and its tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import weather
from ledgerline.sources.tables import VersionedTable
from tests.compare import assert_same, duck

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def data(request, root):
    folder = os.path.join(root, request.param)
    return folder, duck(folder)


CASES = [
    (weather.country_details_query, weather.COUNTRY_DETAILS_SQL),
    (weather.country_density_ranking, weather.COUNTRY_DENSITY_RANKING_SQL),
    (weather.stage_weather_query, weather.STAGE_WEATHER_SQL),
    (weather.daily_weather_obt_query, weather.DAILY_WEATHER_OBT_SQL),
    (weather.weather_validation, weather.WEATHER_VALIDATION_SQL),
    (weather.weather_model_tests_query, weather.WEATHER_MODEL_TESTS_SQL),
    (weather.weather_freshness, weather.WEATHER_FRESHNESS_SQL),
    (weather.weather_country_run, weather.DAILY_WEATHER_OBT_SQL),
]


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data, fn, sql):
    folder, con = data
    assert_same(fn(spark, folder), con, sql)


def test_loading_weather_in_batches_equals_one_load(spark, data, tmp_path):
    folder, _ = data
    one = weather.weather_country_run(spark, folder, warehouse=str(tmp_path / "one"))
    three = weather.weather_country_run(spark, folder, warehouse=str(tmp_path / "three"), batches=3)
    assert one.exceptAll(three).isEmpty() and three.exceptAll(one).isEmpty()
    again = weather.weather_country_run(spark, folder, warehouse=str(tmp_path / "one"))
    assert again.count() == again.select("city_name", "observation_date").distinct().count()


def test_weather_run_continues_from_its_stored_tables(spark, data, tmp_path):
    folder, _ = data
    early, kept = str(tmp_path / "early"), str(tmp_path / "kept")
    rows = spark.read.parquet(f"{folder}/weather_daily.parquet")
    middle = rows.selectExpr("percentile_approx(unix_micros(loaded_at), 0.5)").first()[0]
    rows.where(F.unix_micros("loaded_at") <= middle).write.parquet(f"{early}/weather_daily.parquet")
    spark.read.parquet(f"{folder}/country_payloads.parquet").write.parquet(f"{early}/country_payloads.parquet")
    weather.weather_country_run(spark, early, warehouse=kept)
    later = weather.weather_country_run(spark, folder, warehouse=kept)
    full = weather.daily_weather_obt_query(spark, folder)
    assert later.exceptAll(full).isEmpty() and full.exceptAll(later).isEmpty()
    weather.weather_country_run(spark, folder, warehouse=kept)
    versions = {name: VersionedTable(spark, f"{kept}/{name}", rows.schema).version for name in ("stage_countries", "stage_weather")}
    assert versions == {"stage_countries": 1, "stage_weather": 2}


def test_country_edge_cases(spark):
    # Made-up API responses: empty capital, no currencies, two currencies, tiny area, a 404.
    bodies = [
        ("AAA", 200, '[{"cca3": "AAA", "name": {"common": "Alfa"}, "capital": [], "latlng": [1.5, 2.25], '
                     '"population": 10, "area": 0.4, "region": "eUROPE"}]'),
        ("BBB", 200, '[{"cca3": "BBB", "name": {"common": "Beta"}, "capital": ["B1", "B2"], '
                     '"currencies": {"XBB": {"name": "Beta mark"}, "EUR": {"name": "Euro"}}, "area": 3, "region": "asia"}]'),
        ("CCC", 404, None),
    ]
    df = spark.createDataFrame([(c, s, b) for c, s, b in bodies], "country_code string, http_status int, body string") \
        .withColumn("fetched_at", F.current_timestamp())
    d = {r["country_code"]: r for r in weather.country_details(df).collect()}
    assert set(d) == {"AAA", "BBB"}
    assert d["AAA"]["capital"] is None and d["AAA"]["currency_code"] == "" and d["AAA"]["population"] == 10
    assert d["BBB"]["capital"] == "B1" and d["BBB"]["currency_code"] == "XBB" and d["BBB"]["latitude"] is None
    r = {x["name"]: x for x in weather.density_ranking(df).collect()}
    assert r["Alfa"]["area"] == 0 and float(r["Alfa"]["density"]) == 0 and r["Alfa"]["region"] == "Europe"
    assert r["Beta"]["population"] == 0 and r["Beta"]["region"] == "Asia"


def _file(folder, day, text):
    target = folder / f"load_date={day}"
    target.mkdir(parents=True)
    (target / "weather.json").write_text(text)


def _day(date, high, loaded):
    return (f'{{"city_name":"Tartu","country_code":"EST","latitude":58.3801,"observation_date":"{date}",'
            f'"temp_max_c":{high},"loaded_at":"{loaded}T06:00:00Z"}}')


def test_weather_files_are_loaded_in_date_order_and_reported(spark, tmp_path):
    files = tmp_path / "files"
    _file(files, "2024-01-02", _day("2024-01-01", 1.5, "2024-01-02"))
    _file(files, "2024-01-03", f'[{_day("2024-01-01", 2.5, "2024-01-03")},\n{_day("2024-01-02", 0.1, "2024-01-03")}]')
    repeat = _day("2024-01-02", 0.1, "2024-01-04")
    _file(files, "2024-01-04", f"[{repeat},{repeat}]")
    _file(files, "2024-01-05", "null\n")
    report = weather.load_weather_files(spark, str(files), str(tmp_path / "staged"))
    assert [tuple(r)[1:] for r in report.orderBy("load_date").collect()] == [(1, 1, 0, 0), (2, 1, 1, 0), (2, 0, 0, 1)]
    staged = spark.read.parquet(str(tmp_path / "staged"))
    assert [(str(r[0]), str(r[1])) for r in staged.orderBy("observation_date").select("observation_date", "temp_max_c").collect()] \
        == [("2024-01-01", "2.5"), ("2024-01-02", "0.1")]

    last = tmp_path / "last"
    _file(last, "2024-01-04", f"[{repeat},{repeat}]")
    again = weather.load_weather_files(spark, str(last), str(tmp_path / "again"), staged)
    assert [tuple(r)[1:] for r in again.collect()] == [(2, 0, 0, 1)]
    assert sorted(spark.read.parquet(str(tmp_path / "again")).collect()) == sorted(staged.collect())


def test_broken_weather_file_fails_the_load(spark, tmp_path):
    _file(tmp_path / "files", "2024-01-02", '[{"city_name":"Tartu","observa')  # cut off on purpose
    with pytest.raises(Exception, match="unreadable JSON"):
        weather.load_weather_files(spark, str(tmp_path / "files"), str(tmp_path / "staged"))
