"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalized(col) -> Column:
    """Join key form of an id or e-mail: spaces trimmed, lower case."""
    return F.lower(F.trim(_c(col)))


def collapse_spaces(col) -> Column:
    """Trim and replace every inner run of white space by one space."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def title_case(col) -> Column:
    """Lower-case, then upper-case the first letter of every word.

    A word starts at the beginning of the text and after any character that is
    neither a letter nor a digit, so ``anna-liisa`` gives ``Anna-Liisa`` and
    ``o'connell`` gives ``O'Connell`` (Spark's ``initcap`` splits on spaces only).
    """
    pieces = F.split(F.lower(_c(col)), r"(?<=[^\p{L}\p{N}])")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capitalised, ""))


def capitalize_first(col) -> Column:
    """First character upper case, the rest lower case."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def first_word(col) -> Column:
    """First space-separated word of an already collapsed text."""
    return F.split(_c(col), " ", 2).getItem(0)


def word_remainder(col) -> Column:
    """Everything after the first space of an already collapsed text, or NULL."""
    parts = F.split(_c(col), " ", 2)
    return F.when(F.size(parts) > 1, parts.getItem(1))


def unsafe_to_underscore(col) -> Column:
    """Replace every character outside letters, digits and ``_`` by ``_``."""
    return F.regexp_replace(_c(col), r"[^\p{L}\p{N}_]", "_")


def hash_code(*cols, length: int = 8) -> Column:
    """First ``length`` hex digits of the MD5 of the values joined by ``|``, upper-cased."""
    return F.upper(F.substring(F.md5(F.concat_ws("|", *[_c(c) for c in cols])), 1, length))


def sequence_code(number, prefix: str, width: int) -> Column:
    """A numbered code such as ``SKU-0001`` from a dense key."""
    return F.concat(F.lit(prefix), F.lpad(_c(number).cast("string"), width, "0"))
