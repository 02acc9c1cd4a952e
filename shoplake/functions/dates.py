"""Day arithmetic on ``yyyyMMdd`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c) -> Column:
    """The date of ``yyyyMMdd`` text; NULL for text that is not a real date."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyyMMdd")
    ok = c.rlike(r"^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == c)
    return F.when(ok, parsed)


def partition_date(run_date: Column, delay_days: int = 1) -> Column:
    """Run date minus a delay, as ``yyyyMMdd`` partition text."""
    return F.date_format(F.date_sub(run_date, delay_days), "yyyyMMdd")


def day_start_text(day: Column) -> Column:
    """A date as ``yyyy-MM-dd 00:00:00`` text."""
    return F.date_format(day, "yyyy-MM-dd 00:00:00")


def generate_array(start: Column, end: Column, step: Column | None = None) -> Column:
    """Integers from ``start`` towards ``end`` by ``step`` (default 1).

    A step that points away from ``end`` gives an empty array instead of an
    error; a zero step is an error, as in ``sequence``.
    """
    step = F.lit(1) if step is None else step
    start, end = _col(start), _col(end)
    wrong_way = ((step > 0) & (start > end)) | ((step < 0) & (start < end))
    progression = F.sequence(start.cast("bigint"), end.cast("bigint"), step.cast("bigint"))
    return F.when(wrong_way, F.array().cast("array<bigint>")).otherwise(progression)


def generate_date_array(start: Column, end: Column, step_days: int = 1) -> Column:
    """Every date from ``start`` to ``end`` inclusive; empty when
    ``end`` lies before ``start``."""
    start, end = _col(start), _col(end)
    seq = F.sequence(start, end, F.expr(f"INTERVAL {int(step_days)} DAY"))
    return F.when(end < start, F.array().cast("array<date>")).otherwise(seq)
