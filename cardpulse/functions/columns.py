"""Column expressions shared by the jobs: id cleaning, band rules, text normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_EDGES = r"^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Trim every kind of white space (not only the ASCII blank that ``trim`` removes)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, WS_EDGES, "")


def squeeze_ws(c: Column | str) -> Column:
    """Trim and collapse inner runs of white space to one blank."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def padded_digits(c: Column | str, width: int = 11) -> Column:
    """Id text trimmed and left-padded with zeros; null unless it is 1..width ASCII digits.

    ``lpad`` truncates longer text, so the digit-count check comes first.
    """
    t = strip_ws(c)
    return F.when(t.rlike(rf"^[0-9]{{1,{width}}}$"), F.lpad(t, width, "0"))


def band(value: Column, rules: Sequence[tuple[Column, str]], otherwise: str | None) -> Column:
    """First matching rule wins; rows matching none (including nulls) get ``otherwise``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
