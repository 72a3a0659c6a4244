"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points of the modern scale for finishing positions 1 to 10.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

# Outcome of a race entry by its position text: digits mean classified.
OUTCOME_CODES = (("R", "retired"), ("D", "disqualified"), ("W", "withdrawn"),
                 ("N", "not_classified"), ("E", "excluded"), ("F", "failed_to_qualify"))

NULL_MARKER = "\\N"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fn_concat(a: str | Column, b: str | Column, sep: str = " ") -> Column:
    """``a sep b``; NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def fn_struct_field(struct: str | Column, field: str) -> Column:
    return _col(struct).getField(field)


def full_name(name_struct: str | Column = "name") -> Column:
    """Forename, one space, surname, exactly as stored; NULL if a part is NULL."""
    s = _col(name_struct)
    return fn_concat(s.getField("forename"), s.getField("surname"))


def iso_date(text: str | Column) -> Column:
    """The date when the text is exactly ``yyyy-MM-dd``, else NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def fn_to_timestamp(date: str | Column, time: str | Column) -> Column:
    """Date plus ``HH:mm:ss`` wall-clock time; NULL when missing or malformed.

    Rows are never rejected: ``\\N``, NULL or ``HH:mm`` give a NULL timestamp.
    """
    d, t = _col(date), _col(time)
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)
    return F.when(t.rlike(r"^\d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def fn_case_when(cond: Column, a, b) -> Column:
    """``a`` where ``cond`` holds, else ``b``; a NULL condition takes ``b``."""
    return F.when(cond, a).otherwise(b)


def fn_position_points(position: str | Column, top_n: int = 10) -> Column:
    """``top_n + 1 - position``: first place scores ``top_n``, last scored place 1."""
    return F.lit(top_n + 1) - _col(position)


def modern_points(position: str | Column) -> Column:
    """Points on the modern scale; 0 outside the top ten and for NULL."""
    p = _col(position)
    expr = F.lit(0)
    for place in range(len(MODERN_POINTS), 0, -1):
        expr = F.when(p == place, F.lit(MODERN_POINTS[place - 1])).otherwise(expr)
    return expr


def lap_time_ms(text: str | Column) -> Column:
    """``m:ss.SSS`` as milliseconds; any other text, and a time too long for a lap, gives NULL."""
    t = _col(text)
    pattern = r"^(\d+):(\d{2})\.(\d{3})$"
    ms = (F.regexp_extract(t, pattern, 1).try_cast("bigint") * 60000
          + F.regexp_extract(t, pattern, 2).cast("int") * 1000
          + F.regexp_extract(t, pattern, 3).cast("int"))
    return F.when(t.rlike(pattern) & (F.length(t) <= 12), ms.try_cast("int"))


def plain_seconds(text: str | Column) -> Column:
    """Text that is a plain decimal number of seconds, as DOUBLE; else NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^\d+(\.\d+)?$"), t.try_cast("double"))


def duration_seconds(text: str | Column) -> Column:
    """Stop duration in seconds: ``ss.SSS`` as is, ``m:ss.SSS`` as m*60 + s."""
    t = _col(text)
    minutes = r"^(\d+):(\d{2}(\.\d+)?)$"
    as_minutes = (F.regexp_extract(t, minutes, 1).cast("double") * 60
                  + F.regexp_extract(t, minutes, 2).cast("double"))
    return F.when(t.rlike(minutes), as_minutes).otherwise(plain_seconds(t))


def outcome(position_text: str | Column) -> Column:
    t = _col(position_text)
    expr = F.when(t.rlike(r"^\d+$"), F.lit("classified"))
    for code, label in OUTCOME_CODES:
        expr = expr.when(t == code, F.lit(label))
    return expr.otherwise(F.lit("other"))
