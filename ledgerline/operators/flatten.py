"""JSON API payloads to typed rows, as jobs over a DataFrame with one ``body`` per response.

Each parser declares its schema, so a missing key reads as NULL and a new
key is ignored; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import collapse_spaces

# A user directory response: an array of users with nested address and company.
USERS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StructType([T.StructField("city", T.StringType())])),
    T.StructField("company", T.StructType([T.StructField("name", T.StringType())])),
]))

# A post listing response: an array of posts with the author's id as userId.
POSTS_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("userId", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("body", T.StringType()),
]))

# A position response (coordinates as text, epoch seconds) and a current-weather response.
POSITION_SCHEMA = T.StructType([
    T.StructField("iss_position", T.StructType([T.StructField("latitude", T.StringType()),
                                                T.StructField("longitude", T.StringType())])),
    T.StructField("timestamp", T.LongType()),
])
READING_SCHEMA = T.StructType([T.StructField("current", T.StructType([
    T.StructField("temperature_2m", T.DoubleType()), T.StructField("wind_speed_10m", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType())]))])


def flatten_users(payloads: DataFrame, with_phone: bool = False) -> DataFrame:
    """Users: id, name with white space collapsed, username, email, city and company name."""
    u = F.col("u")
    cols = [u.getField("id").alias("user_id"), collapse_spaces(u.getField("name")).alias("full_name"),
            u.getField("username").alias("username"), u.getField("email").alias("email"),
            u.getField("address").getField("city").alias("city"),
            u.getField("company").getField("name").alias("company_name")]
    if with_phone:
        cols.append(u.getField("phone").alias("phone"))
    return payloads.select(F.explode(F.from_json("body", USERS_SCHEMA)).alias("u")).select(*cols)


def flatten_posts(payloads: DataFrame, min_id: int | None = None, max_id: int | None = None) -> DataFrame:
    """Posts with ``userId`` renamed; optionally one id batch (``min_id`` to ``max_id`` inclusive)."""
    posts = payloads.select(F.inline(F.from_json("body", POSTS_SCHEMA))).withColumnRenamed("userId", "user_id")
    if min_id is not None:
        posts = posts.where(F.col("id") >= min_id)
    if max_id is not None:
        posts = posts.where(F.col("id") <= max_id)
    return posts.withColumnRenamed("id", "post_id")


def flatten_position_readings(positions: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """Positions with numeric coordinates and a UTC time; with ``readings`` (``position_body``,
    ``body``) the optional current-weather fields are attached."""
    p = F.from_json("body", POSITION_SCHEMA)
    out = positions.select(
        F.col("body").alias("position_body"),
        p.getField("iss_position").getField("latitude").try_cast(T.DecimalType(8, 4)).alias("latitude"),
        p.getField("iss_position").getField("longitude").try_cast(T.DecimalType(8, 4)).alias("longitude"),
        F.timestamp_seconds(p.getField("timestamp")).alias("observation_time"))
    if readings is None:
        return out.drop("position_body")
    r = F.from_json("body", READING_SCHEMA).getField("current")
    cur = readings.select("position_body", r.getField("temperature_2m").cast(T.DecimalType(5, 1)).alias("temp_c"),
                          r.getField("wind_speed_10m").cast(T.DecimalType(5, 1)).alias("wind_speed_kmh"),
                          r.getField("weather_code").alias("weather_code"))
    return out.join(cur, "position_body", "left").drop("position_body")
