"""Helpers for the DuckDB reference SQL kept beside each job.

DuckDB divides decimals as doubles; these build exact half-up rounding on
integers instead, so the references state the same decimals as the jobs.
"""

from __future__ import annotations


def half_up_sql(units: str, den: str, scale: int, out_type: str) -> str:
    """``round(units / den)`` half away from zero on integers, scaled down by ``10**scale``."""
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"CAST(CAST(sign({units}) * ((2 * abs({units}) + ({den})) // (2 * ({den}))) AS DECIMAL(38,0))"
            f" * {step} AS {out_type})")


def cents_sql(expr: str) -> str:
    """A two-place decimal as an integer count of hundredths."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def title_case_sql(expr: str) -> str:
    """Lower-case text whose letters after a non-letter, non-digit (and the first) are upper-cased."""
    s = f"lower({expr})"
    return (f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform(generate_series(1, length({s})), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr({s}, i - 1, 1), '[\\pL\\pN]') "
            f"THEN upper(substr({s}, i, 1)) ELSE substr({s}, i, 1) END), '') END")
