"""Data-quality rules.

A check returns the offending rows (or counts) and passes when there are
none.  Rule sets are evaluated in one aggregation pass over the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def violation_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with its violation count, from a single aggregation.

    A rule is a boolean column that is true on offending rows; NULL counts
    as no violation.
    """
    names = list(rules)
    agg = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"_r{i}") for i, n in enumerate(names)],
                 F.count(F.lit(1)).alias("_total"))
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("violations")) for i, n in enumerate(names)])
    return agg.select(F.inline(pairs), F.col("_total").alias("total_rows"))


def with_status(df: DataFrame, count_col: str, ok: str = "OK", bad: str = "WARNING") -> DataFrame:
    return df.withColumn("status", F.when(F.col(count_col) == 0, ok).otherwise(bad))


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Names of the rules a row breaks, in rule order, without NULLs."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]))


def quarantine_split(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantined with ``broken_rules``)."""
    tagged = df.withColumn("broken_rules", broken_rules(rules))
    clean = tagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    return clean, tagged.where(F.size("broken_rules") > 0)


def null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def null_counts(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                               F.col(c).alias("null_rows")) for c in cols])
    return agg.select(F.inline(pairs))


def outside_values(df: DataFrame, col: str, accepted: Sequence[str], rule: str) -> DataFrame:
    """Values outside an accepted list, with their row counts; NULL passes."""
    v = F.col(col)
    return (df.where(v.isNotNull() & ~v.isin(list(accepted))).groupBy(v.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).select(F.lit(rule).alias("rule"), "value", "occurrences"))


def range_violations(df: DataFrame, rules: Mapping[str, tuple[Column, float, float]]) -> DataFrame:
    """Rows outside inclusive bounds per rule; NULL passes."""
    return violation_counts(df, {n: ~e.between(lo, hi) for n, (e, lo, hi) in rules.items()}).select("rule", "violations")


def format_violations(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose non-null ``col`` does not match ``pattern``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def relationship_orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
                         null_is_orphan: bool = False) -> DataFrame:
    """Child rows whose key has no parent row; NULL keys count only with ``null_is_orphan``."""
    p = parent.select(F.col(parent_key).alias(key)).distinct()
    orphans = child.join(p, key, "left_anti")
    return orphans if null_is_orphan else orphans.where(F.col(key).isNotNull())


def column_profile(df: DataFrame, contract: Mapping[str, str], required: Sequence[str]) -> DataFrame:
    """Type, null and distinct counts per column against an agreed schema.

    ``contract`` maps column name to the agreed Spark type name; ``required``
    lists the columns that may not hold NULL.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
                 *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.lit(contract.get(c)).cast("string").alias("expected_type"),
        F.lit(df.schema[c].dataType.simpleString()).alias("actual_type"),
        F.col(f"_z{i}").alias("null_count"), F.col(f"_d{i}").alias("distinct_count"),
        F.lit(c in required).alias("_required")) for i, c in enumerate(cols)])
    out = agg.select("_n", F.inline(rows))
    return out.select(
        "column_name", "expected_type", "actual_type", F.col("_n").alias("row_count"), "null_count", "distinct_count",
        F.coalesce(F.lower("expected_type") == F.lower("actual_type"), F.lit(False)).alias("type_ok"),
        (~(F.col("_required") & (F.col("null_count") > 0))).alias("nulls_ok"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, typed as doubles."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast(T.DoubleType())
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.stddev_samp(v).alias(f"_s{i}"),
                 F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"_n{i}").alias("n"), F.col(f"_m{i}").alias("mean"),
                              F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min_value"),
                              F.col(f"_hi{i}").alias("max_value")) for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.inline(rows))


class QualityGateError(RuntimeError):
    """A gate found offending rows and stopped the build."""


def quality_gate(offending: DataFrame, what: str) -> None:
    """Stop when ``offending`` holds any row."""
    if not offending.isEmpty():
        raise QualityGateError(f"{what}: offending rows found")


def freshness(df: DataFrame, col: str, now, max_age_hours: float) -> DataFrame:
    """One row: latest ``col``, its age in hours, and whether it is stale."""
    last = df.agg(F.max(col).alias("last_at"))
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("last_at")) / F.lit(3_600_000_000.0)
    return last.select("last_at", age.alias("age_hours"), F.coalesce(age > F.lit(float(max_age_hours)), F.lit(True)).alias("is_stale"))
