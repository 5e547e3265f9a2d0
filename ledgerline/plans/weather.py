"""Weather job: country API responses and daily city weather to a one-big-table mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.bodies import unreadable_reason
from ledgerline.functions.dates import hours_between
from ledgerline.functions.text import capitalize_first, title_case
from ledgerline.operators.loading import upsert
from ledgerline.operators.windows import top_n_per_group
from ledgerline.plans.reference_sql import half_up_sql, title_case_sql
from ledgerline.session import new_work_dir
from ledgerline.sources.files import json_load
from ledgerline.sources.tables import VersionedTable, read_table

# Declared schema of one element of a country API response (the body is an array of these).
COUNTRY_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("cca3", T.StringType()),
    T.StructField("name", T.StructType([T.StructField("common", T.StringType()),
                                        T.StructField("official", T.StringType())])),
    T.StructField("capital", T.ArrayType(T.StringType())),
    T.StructField("latlng", T.ArrayType(T.DoubleType())),
    T.StructField("population", T.LongType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("currencies", T.MapType(T.StringType(), T.StructType([
        T.StructField("name", T.StringType()), T.StructField("symbol", T.StringType())]))),
    T.StructField("region", T.StringType()),
]))

# Declared schema of a daily weather API response: parallel arrays, one index per day.
DAILY_SERIES_SCHEMA = T.StructType([T.StructField("daily", T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.DecimalType(5, 1))),
    T.StructField("temperature_2m_min", T.ArrayType(T.DecimalType(5, 1))),
    T.StructField("precipitation_sum", T.ArrayType(T.DecimalType(7, 1))),
    T.StructField("wind_speed_10m_max", T.ArrayType(T.DecimalType(5, 1))),
]))])

WEATHER_MEASURES = ["temp_max_c", "temp_min_c", "precipitation_mm", "wind_speed_max_kmh"]
WEATHER_COLUMNS = ["city_name", "country_code", "latitude", "longitude", "observation_date", *WEATHER_MEASURES,
                   "loaded_at"]

# Declared schema of one object of a landed daily weather file.
WEATHER_FILE_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DecimalType(7, 4)), T.StructField("longitude", T.DecimalType(7, 4)),
    T.StructField("observation_date", T.DateType()), T.StructField("temp_max_c", T.DecimalType(5, 1)),
    T.StructField("temp_min_c", T.DecimalType(5, 1)), T.StructField("precipitation_mm", T.DecimalType(7, 1)),
    T.StructField("wind_speed_max_kmh", T.DecimalType(5, 1)), T.StructField("loaded_at", T.TimestampType()),
])


def country_elements(payloads: DataFrame) -> DataFrame:
    """One row per country element of every readable response, with the fetch time."""
    ok = payloads.where((F.col("http_status") == 200) & unreadable_reason(F.col("body"), "country_payloads").isNull())
    return ok.select("fetched_at", F.explode(F.from_json("body", COUNTRY_SCHEMA)).alias("c"))


def country_details(payloads: DataFrame) -> DataFrame:
    """Typed country rows: first capital, first currency in document order (or empty strings)."""
    c = F.col("c")
    first_currency = F.get(F.map_entries(c.getField("currencies")), 0)
    latlng = c.getField("latlng")
    return country_elements(payloads).select(
        c.getField("cca3").alias("country_code"), c.getField("name").getField("common").alias("country_name"),
        F.get(c.getField("capital"), 0).alias("capital"),
        F.get(latlng, 0).cast(T.DecimalType(7, 4)).alias("latitude"),
        F.get(latlng, 1).cast(T.DecimalType(7, 4)).alias("longitude"),
        c.getField("population").alias("population"),
        c.getField("area").cast(T.DecimalType(12, 2)).alias("area_km2"),
        F.coalesce(first_currency.getField("key"), F.lit("")).alias("currency_code"),
        F.coalesce(first_currency.getField("value").getField("name"), F.lit("")).alias("currency_name"),
        F.col("fetched_at").alias("loaded_at"))


def stage_countries(details: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Upsert countries by code; the latest response wins."""
    return upsert(staged, details, ["country_code"], ["loaded_at"])


def density_ranking(payloads: DataFrame, k: int = 20) -> DataFrame:
    """Countries of all regions with density; the ``k`` densest numbered 1..k (a top-k report)."""
    c = F.col("c")
    rows = country_elements(payloads).select(
        F.coalesce(c.getField("name").getField("common"), F.lit("Unknown")).alias("name"),
        F.get(c.getField("capital"), 0).alias("capital"),
        F.coalesce(c.getField("population"), F.lit(0)).cast("long").alias("population"),
        F.coalesce(c.getField("area").cast("long"), F.lit(0)).alias("area"),
        capitalize_first(c.getField("region")).alias("region"))
    density = F.when(F.col("area") > 0, F.round(F.col("population").cast(T.DecimalType(20, 0)) / F.col("area"), 2)) \
        .otherwise(F.lit(0)).cast(T.DecimalType(18, 2))
    ranked = top_n_per_group(rows.withColumn("density", density).withColumn("_all", F.lit(1)), ["_all"],
                             [F.col("density").desc(), F.col("name").asc()], k, "rank")
    return ranked.select("rank", "name", "capital", "population", "area", "region", "density")


def stage_weather(rows: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """One row per city and date: the latest load wins, then the greater measures (NULLs lose)."""
    order = ["loaded_at", *WEATHER_MEASURES]
    return upsert(staged, rows.select(*WEATHER_COLUMNS), ["city_name", "observation_date"], order)


def load_weather_files(spark: SparkSession, folder: str, table: str, staged: DataFrame | None = None) -> DataFrame:
    """Load all JSON files of ``folder/load_date=.../`` into ``table`` and report what each date changed.

    The result equals loading the dates one after another with
    :func:`stage_weather`, but takes one job however many files have landed:
    the staged row of a city and day after each load is the greatest version
    seen so far.  ``staged`` holds rows of earlier loads.  Per ``load_date``:
    ``file_rows`` counts objects; ``inserted``, ``updated`` and ``unchanged``
    count distinct city and day pairs, a pair being updated when its staged row
    changed in any column but ``loaded_at``.  Files that hold only ``null`` add
    nothing; unreadable JSON fails the load.
    """
    keys = ["city_name", "observation_date"]
    values = [c for c in WEATHER_COLUMNS if c not in (*keys, "loaded_at", *WEATHER_MEASURES)]
    version = F.struct("loaded_at", *WEATHER_MEASURES, *values)
    rows = json_load(spark, folder, WEATHER_FILE_SCHEMA).withColumn("load_date", F.col("load_date").cast("date"))
    loads = rows.groupBy(*keys, "load_date").agg(F.count(F.lit(1)).alias("objects"), F.max(version).alias("version"))
    if staged is not None:
        loads = loads.unionByName(staged.select(*keys, F.lit(None).cast("date").alias("load_date"),
                                                F.lit(0).cast("long").alias("objects"), version.alias("version")))
    by_load = Window.partitionBy(*keys).orderBy(F.col("load_date").asc_nulls_first())
    states = loads.withColumn("after", F.max("version").over(by_load)).withColumn(
        "before", F.lag("after").over(by_load)).checkpoint()

    latest = states.groupBy(*keys).agg(F.max("after").alias("row")).select(*keys, "row.*")
    latest.select(*WEATHER_COLUMNS).write.parquet(table)
    new = F.col("before").isNull()
    same = F.col("after").dropFields("loaded_at").eqNullSafe(F.col("before").dropFields("loaded_at"))
    return states.where(F.col("load_date").isNotNull()).groupBy("load_date").agg(
        F.sum("objects").alias("file_rows"), F.count_if(new).alias("inserted"),
        F.count_if(~new & ~same).alias("updated"), F.count_if(~new & same).alias("unchanged"))


def daily_weather_obt(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """One big table: zero-filled rain and wind, mean temperature, country attributes on the exact code."""
    w = staged.where(F.col("temp_max_c").isNotNull())
    c = countries.select("country_code", title_case(F.trim("country_name")).alias("country_name"),
                         title_case(F.trim("capital")).alias("capital"), "population",
                         F.upper(F.trim("currency_code")).alias("currency_code"))
    avg = F.round((F.col("temp_max_c") + F.col("temp_min_c")) / 2, 1).cast(T.DecimalType(6, 1))
    out = w.join(c, "country_code", "left")
    return out.select(
        "observation_date", "city_name", "country_code", "country_name", "capital", "population", "currency_code",
        "temp_max_c", "temp_min_c", avg.alias("temp_avg_c"),
        F.coalesce("precipitation_mm", F.lit(0)).cast(T.DecimalType(7, 1)).alias("precipitation_mm"),
        F.coalesce("wind_speed_max_kmh", F.lit(0)).cast(T.DecimalType(5, 1)).alias("wind_speed_max_kmh"),
        "loaded_at")


def validation_summary(staged: DataFrame, countries: DataFrame) -> DataFrame:
    w = staged.agg(F.count(F.lit(1)).alias("weather_rows"), F.count_if(F.col("temp_max_c").isNull()).alias("n")).first()
    nc = countries.count()
    spark = staged.sparkSession
    return spark.createDataFrame([(w[0], nc, w[1])], "weather_rows bigint, countries_rows bigint, null_temperatures bigint") \
        .withColumn("status", F.when(F.col("null_temperatures") == 0, "OK").otherwise("WARNING"))


def weather_model_tests(obt: DataFrame, countries: DataFrame) -> DataFrame:
    n = obt.agg(F.count_if(F.col("observation_date").isNull()), F.count_if(F.col("city_name").isNull())).first()
    dup = (obt.where(F.col("city_name").isNotNull() & F.col("observation_date").isNotNull())
           .groupBy("city_name", "observation_date").count().where("count > 1")
           .agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0])
    orphans = obt.where(F.col("country_code").isNotNull()).join(countries.select("country_code"), "country_code",
                                                                "left_anti").count()
    rows = [("daily_weather_obt.observation_date not_null", n[0]), ("daily_weather_obt.city_name not_null", n[1]),
            ("daily_weather_obt city_name+observation_date unique", dup),
            ("daily_weather_obt.country_code relationships country_details", orphans)]
    return obt.sparkSession.createDataFrame([(a, int(b)) for a, b in rows], "test_name string, failures bigint") \
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def flatten_daily_series(responses: DataFrame, key: str = "city_name") -> DataFrame:
    """Parallel daily arrays to one row per index; an empty ``time`` array gives no rows."""
    d = F.from_json("body", DAILY_SERIES_SCHEMA).getField("daily")
    zipped = responses.select(key, F.inline(F.arrays_zip(
        d.getField("time").alias("t"), d.getField("temperature_2m_max").alias("mx"),
        d.getField("temperature_2m_min").alias("mn"), d.getField("precipitation_sum").alias("pr"),
        d.getField("wind_speed_10m_max").alias("wd"))))
    return zipped.select(key, F.to_date("t").alias("observation_date"), F.col("mx").alias("temp_max_c"),
                         F.col("mn").alias("temp_min_c"), F.col("pr").alias("precipitation_mm"),
                         F.col("wd").alias("wind_speed_max_kmh"))


def city_freshness(weather: DataFrame, now: dt.datetime, max_age_hours: float) -> DataFrame:
    g = weather.groupBy("city_name").agg(F.max("observation_date").alias("last_observation_date"),
                                         F.max("loaded_at").alias("last_loaded_at"))
    age = hours_between(F.lit(now).cast("timestamp"), F.col("last_loaded_at"))
    return g.select("city_name", "last_observation_date", "last_loaded_at", age.alias("age_hours"),
                    (age > F.lit(float(max_age_hours))).alias("is_stale"))


# ---------------------------------------------------------------- queries of (spark, source_dir)

def _weather(spark, source_dir):
    return read_table(spark, source_dir, "weather_daily")


def _countries(spark, source_dir):
    return read_table(spark, source_dir, "country_payloads")


def country_details_query(spark, source_dir):
    return country_details(_countries(spark, source_dir))


def country_density_ranking(spark, source_dir):
    return density_ranking(_countries(spark, source_dir))


def stage_weather_query(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'weather')}/stage_weather"
    stage_weather(_weather(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_weather_obt_query(spark, source_dir):
    return daily_weather_obt(stage_weather(_weather(spark, source_dir)), country_details(_countries(spark, source_dir)))


def weather_validation(spark, source_dir):
    return validation_summary(stage_weather(_weather(spark, source_dir)), country_details(_countries(spark, source_dir)))


def weather_model_tests_query(spark, source_dir):
    countries = country_details(_countries(spark, source_dir))
    return weather_model_tests(daily_weather_obt(stage_weather(_weather(spark, source_dir)), countries), countries)


def weather_freshness(spark: SparkSession, source_dir: str,
                      now: dt.datetime = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc),
                      max_age_hours: float = 48.0) -> DataFrame:
    return city_freshness(_weather(spark, source_dir), now, max_age_hours)


def _extend(table: VersionedTable, rows: DataFrame, stage: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Upsert the rows loaded after the newest stored one; without any the table stays as it is."""
    newest = table.read().agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if newest is not None:
        rows = rows.where(F.unix_micros("loaded_at") > newest)
    if not table.version or not rows.isEmpty():
        table.replace(stage(rows, table.read()))


def weather_country_run(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        batches: int = 1) -> DataFrame:
    """Stage countries and weather by upsert, build and test the mart, write the validation.

    All tables are kept below ``warehouse``.  A later run upserts only what was
    loaded since, so rows must land in the order of ``loaded_at``.  With
    ``batches`` > 1 the weather rows are loaded in that many slices in that
    order; the tables equal a single load.
    """
    warehouse = warehouse or new_work_dir(spark, "weather_warehouse")

    def table(name: str, like: DataFrame) -> VersionedTable:
        return VersionedTable(spark, f"{warehouse}/{name}", like.schema)

    def keep(name: str, df: DataFrame) -> DataFrame:
        product = table(name, df)
        product.replace(df)
        return product.read()

    details, weather = country_details(_countries(spark, source_dir)), _weather(spark, source_dir)
    staged_countries, staged = table("stage_countries", details), table("stage_weather", stage_weather(weather))
    _extend(staged_countries, details, stage_countries)
    bounds = []
    if batches > 1:
        ts = weather.select(F.unix_micros("loaded_at").alias("_us"))
        bounds = ts.approxQuantile("_us", [i / batches for i in range(1, batches)], 0.001)
    for latest in bounds:
        _extend(staged, weather.where(F.unix_micros("loaded_at") <= F.lit(latest)), stage_weather)
    _extend(staged, weather, stage_weather)
    countries = staged_countries.read()
    obt = keep("daily_weather_obt", daily_weather_obt(staged.read(), countries))
    keep("test_results", weather_model_tests(obt, countries))
    keep("weather_validation", validation_summary(staged.read(), countries))
    return obt


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

COUNTRY_DETAILS_SQL = """
WITH ok AS (SELECT fetched_at, body FROM country_payloads WHERE http_status = 200 AND body IS NOT NULL),
e AS (SELECT fetched_at, unnest(CAST(json(body) AS JSON[])) AS c FROM ok)
SELECT c->>'$.cca3' AS country_code, c->>'$.name.common' AS country_name, c->>'$.capital[0]' AS capital,
       CAST(CAST(c->>'$.latlng[0]' AS DOUBLE) AS DECIMAL(7,4)) AS latitude,
       CAST(CAST(c->>'$.latlng[1]' AS DOUBLE) AS DECIMAL(7,4)) AS longitude,
       CAST(c->>'$.population' AS BIGINT) AS population,
       CAST(CAST(c->>'$.area' AS DOUBLE) AS DECIMAL(12,2)) AS area_km2,
       coalesce(json_keys(c->'$.currencies')[1], '') AS currency_code,
       coalesce(c->'$.currencies'->(json_keys(c->'$.currencies')[1])->>'$.name', '') AS currency_name,
       fetched_at AS loaded_at
FROM e
"""

STAGE_WEATHER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, observation_date
           ORDER BY loaded_at DESC, temp_max_c DESC NULLS LAST, temp_min_c DESC NULLS LAST,
                    precipitation_mm DESC NULLS LAST, wind_speed_max_kmh DESC NULLS LAST) AS rn
  FROM weather_daily) WHERE rn = 1
"""

WEATHER_VALIDATION_SQL = f"""
WITH s AS ({STAGE_WEATHER_SQL})
SELECT (SELECT count(*) FROM s) AS weather_rows, (SELECT count(*) FROM ({COUNTRY_DETAILS_SQL})) AS countries_rows,
       (SELECT count(*) FROM s WHERE temp_max_c IS NULL) AS null_temperatures,
       CASE WHEN (SELECT count(*) FROM s WHERE temp_max_c IS NULL) = 0 THEN 'OK' ELSE 'WARNING' END AS status
"""

# Freshness at the default clock 2025-02-01 UTC with a 48-hour limit.
WEATHER_FRESHNESS_SQL = """
SELECT city_name, max(observation_date) AS last_observation_date, max(loaded_at) AS last_loaded_at,
       (epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 AS age_hours,
       (epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') - epoch_us(max(loaded_at))) / 3600000000.0 > 48 AS is_stale
FROM weather_daily GROUP BY city_name
"""

DAILY_WEATHER_OBT_SQL = f"""
WITH s AS ({STAGE_WEATHER_SQL}), c AS ({COUNTRY_DETAILS_SQL})
SELECT s.observation_date, s.city_name, s.country_code, {title_case_sql("trim(c.country_name)")} AS country_name,
       {title_case_sql("trim(c.capital)")} AS capital, c.population, upper(trim(c.currency_code)) AS currency_code,
       s.temp_max_c, s.temp_min_c, CAST(round((s.temp_max_c + s.temp_min_c) * 0.5, 1) AS DECIMAL(6,1)) AS temp_avg_c,
       CAST(coalesce(s.precipitation_mm, 0) AS DECIMAL(7,1)) AS precipitation_mm,
       CAST(coalesce(s.wind_speed_max_kmh, 0) AS DECIMAL(5,1)) AS wind_speed_max_kmh, s.loaded_at
FROM s LEFT JOIN c ON c.country_code = s.country_code
WHERE s.temp_max_c IS NOT NULL
"""

COUNTRY_DENSITY_RANKING_SQL = f"""
WITH ok AS (SELECT body FROM country_payloads WHERE http_status = 200 AND body IS NOT NULL),
e AS (SELECT unnest(CAST(json(body) AS JSON[])) AS c FROM ok),
r AS (
  SELECT coalesce(c->>'$.name.common', 'Unknown') AS name, c->>'$.capital[0]' AS capital,
         coalesce(CAST(c->>'$.population' AS BIGINT), 0) AS population,
         coalesce(CAST(trunc(CAST(c->>'$.area' AS DOUBLE)) AS BIGINT), 0) AS area,
         upper(substr(c->>'$.region', 1, 1)) || lower(substr(c->>'$.region', 2)) AS region
  FROM e
), d AS (
  SELECT *, CASE WHEN area > 0 THEN {half_up_sql("CAST(100 * population AS HUGEINT)", "area", 2, "DECIMAL(18,2)")}
                 ELSE CAST(0 AS DECIMAL(18,2)) END AS density
  FROM r
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY density DESC, name) AS INTEGER) AS rank, name, capital, population, area,
         region, density
  FROM d) WHERE rank <= 20
"""

WEATHER_MODEL_TESTS_SQL = f"""
WITH o AS ({DAILY_WEATHER_OBT_SQL}), c AS ({COUNTRY_DETAILS_SQL}), r AS (
SELECT 'daily_weather_obt.observation_date not_null' AS test_name, (SELECT count(*) FROM o WHERE observation_date IS NULL) AS failures
UNION ALL SELECT 'daily_weather_obt.city_name not_null', (SELECT count(*) FROM o WHERE city_name IS NULL)
UNION ALL SELECT 'daily_weather_obt city_name+observation_date unique',
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM o GROUP BY city_name, observation_date HAVING count(*) > 1))
UNION ALL SELECT 'daily_weather_obt.country_code relationships country_details',
  (SELECT count(*) FROM o WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM c)))
SELECT test_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
"""
