"""Dimensional modelling: members with surrogate keys, facts, calendars, history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_key, date_parts, date_series
from ledgerline.operators.keys import dense_keys, next_keys

# Day parts by hour of day: morning 6-11, noon 12-13, afternoon 14-17,
# evening 18-22, night otherwise; business hours are 8-17.
DAY_PARTS = [("morning", 6, 11), ("noon", 12, 13), ("afternoon", 14, 17), ("evening", 18, 22)]
NIGHT = "night"
BUSINESS_HOURS = (8, 17)

OPEN_END_DATE = "9999-12-31"


class ConflictingAttributeError(ValueError):
    """One dimension member carries two different values of an attribute."""


def build_dimension(src: DataFrame, natural_key: Sequence[str], key_name: str,
                    attrs: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Distinct members of ``natural_key`` with dense keys in natural-key order.

    Attributes must be functionally dependent on the natural key: with
    ``strict`` a member with two values of an attribute raises
    :class:`ConflictingAttributeError`; otherwise the greatest value wins.
    Members are aggregated partially before the shuffle, and the conflict
    test rides on the job that numbers them.
    """
    natural_key, attrs = list(natural_key), list(attrs)
    if not attrs:
        members = src.select(*natural_key).distinct()
        return dense_keys(members, natural_key, key_name).select(key_name, *natural_key)
    members = src.groupBy(*natural_key).agg(
        *[F.max(a).alias(a) for a in attrs], *[F.min(a).alias(f"_min_{a}") for a in attrs])
    clash = F.lit(False)
    for a in attrs:
        clash = clash | ~F.col(a).eqNullSafe(F.col(f"_min_{a}"))
    try:
        keyed = dense_keys(members, natural_key, key_name, conflict=clash if strict else None)
    except ValueError as err:
        raise ConflictingAttributeError(f"members of {natural_key} with several values of {attrs}") from err
    return keyed.select(key_name, *natural_key, *attrs)


def date_dimension(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts."""
    days = spark.range(1).select(F.explode(date_series(F.lit(start), F.lit(end))).alias("full_date"))
    return date_dimension_of(days)


def date_dimension_of(days: DataFrame, col: str = "full_date") -> DataFrame:
    parts = date_parts(F.col(col))
    return days.select(date_key(col).alias("date_key"), F.col(col).alias("full_date"),
                       *[v.alias(k) for k, v in parts.items()])


def time_dimension(spark: SparkSession) -> DataFrame:
    """24 rows, one per hour; ``time_key`` is hour + 1."""
    hour = F.col("id").cast("int")
    part = F.lit(NIGHT)
    for label, lo, hi in reversed(DAY_PARTS):
        part = F.when(hour.between(lo, hi), F.lit(label)).otherwise(part)
    return spark.range(24).select(
        (hour + 1).alias("time_key"), hour.alias("hour"), part.alias("day_part"),
        hour.between(*BUSINESS_HOURS).alias("is_business_hours"),
    )


def closed_history(points: DataFrame, key: Sequence[str], at: str, value: str) -> DataFrame:
    """Type-2 history with closed date intervals from dated observations.

    ``points`` holds one value per key and date.  A version opens on each
    date whose value differs from the open version's; it ends the day before
    the next version opens, the last one on 9999-12-31.  Returns the
    versions and, per observed date, the version number that holds it.
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(at)
    flagged = points.withColumn(
        "_new", F.coalesce(~F.lag(value).over(w).eqNullSafe(F.col(value)), F.lit(True)).cast("int"))
    numbered = flagged.withColumn("version_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.where(F.col("_new") == 1).select(*key, "version_no", value, F.col(at).alias("valid_from"))
    wv = Window.partitionBy(*key).orderBy("version_no")
    nxt = F.lead("valid_from").over(wv)
    versions = versions.withColumns({
        "valid_to": F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END_DATE).cast("date")),
        "is_current": nxt.isNull(),
    })
    return versions, numbered.select(*key, at, "version_no")


def scd2_apply(dim: DataFrame, changes: DataFrame, key: Sequence[str], attrs: Sequence[str], effective: str,
               surrogate: str) -> DataFrame:
    """Apply a batch of changes to a type-2 dimension with closed date intervals.

    ``dim`` holds ``surrogate``, ``key``, ``attrs``, ``valid_from``, ``valid_to``
    and ``is_current``; ``changes`` holds ``key``, ``attrs`` and an
    ``effective`` date.  Per key the batch's last change on its latest date
    counts.  When its attributes differ from the current row (NULLs equal),
    the current row closes the day before and a new current row opens under a
    new surrogate key; unknown keys are inserted.  Keys continue from the
    dimension's largest surrogate key.
    """
    key, attrs = list(key), list(attrs)
    latest = changes.groupBy(*key).agg(F.max(F.struct(effective, *attrs)).alias("_c")).select(
        *key, *[F.col(f"_c.{a}").alias(a) for a in [effective, *attrs]])
    current = dim.where("is_current")
    same = F.lit(True)
    for a in attrs:
        same = same & current[a].eqNullSafe(latest[a])
    cond = [current[k] == latest[k] for k in key]
    moved = latest.join(current, cond, "left").where(current[surrogate].isNull() | ~same).select(
        *[latest[k] for k in key], *[latest[a] for a in attrs], latest[effective])
    closing = moved.join(current.select(*key, surrogate), key).select(surrogate, F.col(effective).alias("_eff"))
    closed = (dim.join(closing, surrogate, "left")
              .withColumn("valid_to", F.when(F.col("_eff").isNotNull(), F.date_sub("_eff", 1)).otherwise(F.col("valid_to")))
              .withColumn("is_current", F.col("is_current") & F.col("_eff").isNull())
              .drop("_eff"))
    top = dim.agg(F.max(surrogate)).first()[0] or 0
    opened = dense_keys(moved, [*key], surrogate, start=top + 1).select(
        surrogate, *key, *attrs, F.col(effective).alias("valid_from"),
        F.lit(OPEN_END_DATE).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed.unionByName(opened.select(*closed.columns))


def new_members(stored: DataFrame, batch: DataFrame, natural_key: Sequence[str], key_name: str) -> DataFrame:
    """Members of ``batch`` that ``stored`` lacks, numbered above its greatest key.

    Stored members keep their keys, and a key is never given twice, so loading
    a batch again finds nothing new.  ``batch`` holds one row per member.
    Append the result before reading keys from it (see :func:`next_keys`).
    """
    return next_keys(batch.join(stored.select(*natural_key), list(natural_key), "left_anti"), stored, key_name)


def extend_history(stored: DataFrame, points: DataFrame, key: Sequence[str], at: str, value: str,
                   surrogate: str) -> DataFrame:
    """Extend a stored type-2 history by dated observations, several per key if need be.

    ``stored`` has ``surrogate``, ``key``, ``version_no``, ``value``,
    ``valid_from``, ``valid_to`` and ``is_current``.  Where an observation
    differs from the open version, that version ends the day before and the
    next one opens under a new surrogate key.  Versions keep their keys, and
    repeated observations change nothing.  Returns all versions of the observed
    keys, to be written before use; other keys stay as stored.
    """
    key = list(key)
    known = stored.join(points.select(*key).distinct(), key, "left_semi")
    seen = known.select(*key, F.col("valid_from").alias(at), value).unionByName(points.select(*key, at, value))
    versions, _ = closed_history(seen.groupBy(*key, at).agg(F.max(value).alias(value)), key, at, value)
    versions = versions.join(known.select(*key, "valid_from", F.col(surrogate).alias("_kept")), [*key, "valid_from"], "left")
    return next_keys(versions, stored, surrogate).withColumn(surrogate, F.coalesce("_kept", surrogate)).drop("_kept")
