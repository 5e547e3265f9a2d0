"""Pick one row per key.

A pick is written as a grouped ``max`` / ``min`` over a struct of the row,
not as ``row_number() == 1`` over a window: the aggregate is computed
partially on the map side, so a key holding a large share of the rows is
reduced before the shuffle instead of landing whole in one task.

Every pick takes a total order: the given order columns, then every other
column, so the kept row never depends on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], fn) -> DataFrame:
    """``fn`` (``max`` or ``min``) of one struct per row: the order fields first, then every
    other column, so each column travels through the shuffle once and ties are broken
    on the whole row."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.select(*keys).distinct()
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    row = F.struct(*order_cols, *[F.col(v) for v in values])
    picked = df.groupBy(*keys).agg(fn(row).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{v}").alias(v) for v in values]).select(
        *df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` per key (NULL order fields lose)."""
    return _pick(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` per key (NULL order fields win; guard them)."""
    return _pick(df, keys, order, F.min)


def lookup_one(df: DataFrame, other: DataFrame, on: Sequence[str], order: Sequence[str],
               take: Sequence[str], latest: bool = False) -> DataFrame:
    """Attach one row of ``other`` per key (a correlated ``LIMIT 1``); NULL when none."""
    cols = list(dict.fromkeys([*on, *take, *order]))
    pick = latest_per_key if latest else earliest_per_key
    picked = pick(other.select(*cols), on, order).select(*on, *take)
    return df.join(picked, list(on), "left")


def latest_earlier(df: DataFrame, other: DataFrame, on: Sequence[str], at: str, other_at: str, take: Sequence[str],
                   name: str = "earlier") -> DataFrame:
    """Attach the last row of ``other`` at or before each row's time (a correlated ``ORDER BY .. LIMIT 1``).

    Rows of both sides are merged in time order per key, and every row of ``df``
    takes the last one of ``other`` before it, so no row is paired with all
    rows of its key.  Adds the struct ``name`` with ``other_at`` and ``take``
    (null when there is none; ties go to the greatest ``take``), and
    ``later_<name>``, the number of rows of ``other`` that come after.
    """
    found = F.struct(F.col(other_at), *take)
    rows = df.select(*on, F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.struct(*df.columns).alias("_row")).unionByName(
        other.where(F.col(other_at).isNotNull()).select(*on, F.col(other_at).alias("_at"), F.lit(0).alias("_asks"), found.alias(name)),
        allowMissingColumns=True)
    key = Window.partitionBy(*on)
    so_far = key.orderBy("_at", "_asks", name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({name: F.last(name, ignorenulls=True).over(so_far),
                             f"later_{name}": F.count_if(F.col("_asks") == 0).over(key) - F.count_if(F.col("_asks") == 0).over(so_far)})
    return rows.where("_asks = 1").select("_row.*", name, f"later_{name}")
