"""Joins against lookups and normalised keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalized


BROADCAST_BYTES = 8 << 20  # a side of a join is sent to all tasks up to this measured size


def row_bytes(df: DataFrame) -> Column:
    """Size of a row: the bytes of its texts, and 16 for every column."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    return sum(texts, F.lit(16 * len(df.columns)))


def broadcast_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join if its measured size allows it, and leave it as it is otherwise."""
    size = df.agg(F.sum(row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


class DuplicateKeyError(ValueError):
    """A lookup key matches more than one row, so a join would multiply rows."""


def duplicated_keys(df: DataFrame, key: Column | str, name: str = "key_value") -> DataFrame:
    """Non-null key values that occur on more than one row, with their counts."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        df.select(k.alias(name)).where(F.col(name).isNotNull())
        .groupBy(name).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def require_unique(df: DataFrame, key: Column | str, what: str) -> None:
    """Fail when ``key`` is not unique among the non-null keys of ``df``."""
    if not duplicated_keys(df, key).isEmpty():
        raise DuplicateKeyError(f"{what}: key is not unique")


def normalized_lookup_join(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str,
                           take: Mapping[str, str], check_unique: bool = True) -> DataFrame:
    """Left-join ``lookup`` on ``lower(trim(key))``, adding ``take`` (source -> output name).

    Unmatched rows keep NULLs.  The lookup is reduced to one row per
    normalised key, so the join never multiplies rows; with
    ``check_unique`` a row whose key matched several lookup rows fails the
    job with :class:`DuplicateKeyError` semantics (``raise_error`` inside the
    same plan, no extra pass).  The join strategy is left to Catalyst: a
    lookup under the broadcast threshold is broadcast, a larger one shuffled.
    """
    outs = list(take.values())
    lk = lookup.select(normalized(lookup_key).alias("_lk"), *[F.col(s).alias(o) for s, o in take.items()])
    lk = lk.where(F.col("_lk").isNotNull()).groupBy("_lk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(o).alias(o) for o in outs])
    joined = df.withColumn("_dk", normalized(key)).join(lk, F.col("_dk") == F.col("_lk"), "left")
    if check_unique:
        message = F.concat(F.lit(f"lookup key {lookup_key} matches several rows: "), F.col("_dk"))
        joined = joined.withColumns({
            o: F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.col(o)) for o in outs})
    return joined.drop("_dk", "_lk", "_n")


def key_overlap(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column,
                name: str = "key") -> DataFrame:
    """Distinct non-null keys of both sides, labelled both / left_only / right_only."""
    lk = left.select(left_key.alias(name)).where(F.col(name).isNotNull()).distinct().withColumn("_l", F.lit(True))
    rk = right.select(right_key.alias(name)).where(F.col(name).isNotNull()).distinct().withColumn("_r", F.lit(True))
    both = lk.join(rk, name, "full_outer")
    return both.select(
        name,
        F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only").alias("side"),
    )


def version_join(fact: DataFrame, dim: DataFrame, key: Sequence[str], at: str, valid_from: str, valid_to: str,
                 closed: bool = True) -> DataFrame:
    """As-of join: attach the dimension version whose interval holds ``fact[at]``.

    An equi-join on the key plus a range condition; ``closed`` intervals
    include ``valid_to``, half-open ones exclude it.
    """
    cond = [fact[k] == dim[k] for k in key]
    cond.append(fact[at] >= dim[valid_from])
    cond.append(fact[at] <= dim[valid_to] if closed else fact[at] < dim[valid_to])
    out = fact.join(dim, cond, "left")
    for k in key:
        out = out.drop(dim[k])
    return out
