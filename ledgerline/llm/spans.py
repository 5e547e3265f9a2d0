"""Places of pattern matches in a text, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,end:bigint,value:string>"


def pattern_spans(text: Column, pattern: str | Column, keep: Callable[[Column], Column] | None = None,
                  hint: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of a Java pattern: ``start``, ``end`` (exclusive, code points), ``value``.

    A column as ``pattern`` gives every row its own.
    ``keep`` drops matches after they were found, so a dropped match still uses
    up its text.  ``hint`` is a cheap test without which no match can exist.
    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.  Adding to a list copies it, so matches are
    taken in runs of about the square root of their number.  A null text has
    no spans.
    """
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.lit(None).cast(f"array<{SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        kept = part["value"].isNotNull() & (keep(part["value"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], new)).otherwise(state["spans"]).alias("spans"))

    def placed(parts: Column) -> Column:
        run = F.ceil(F.sqrt(F.size(parts))).cast("int")
        runs = F.transform(F.sequence(F.lit(1), F.size(parts), run), lambda first: F.slice(parts, first, run))
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("runs"))
        return F.aggregate(runs, start, lambda state, some: F.aggregate(
            some, F.struct(state["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")), step,
            lambda end: F.struct(end["at"].alias("at"), F.concat(state["runs"], F.array(end["spans"])).alias("runs"))),
            lambda state: F.flatten(state["runs"]))

    spans = F.transform(F.array(found), placed)[0]  # names the matches, so that they are searched for once
    matches = F.rlike(text, F.lit(pattern))
    possible = matches if hint is None else hint & matches
    return F.coalesce(F.when(possible, spans).otherwise(none), F.array().cast(f"array<{SPAN}>"))


def of_kind(kind: str, rank: int, spans: Column) -> Column:
    """Name the kind of every span; ``rank`` orders kinds."""
    return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), s["value"].alias("value")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
