"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- dates

def weekday_monday0(date: ColumnLike) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(_col(date))


def calendar_parts(date: ColumnLike) -> dict[str, Column]:
    """``dow`` (Monday 0), ``year`` and ``month`` of a date, as ints."""
    d = _col(date)
    return {"dow": F.weekday(d), "year": F.year(d), "month": F.month(d)}


def lead_days(visit_ts: ColumnLike, reserve_ts: ColumnLike) -> Column:
    """Calendar days from booking to visit: both times are cut to their date
    first, so 23:30 to 00:30 the next day is one day; negatives are kept."""
    return F.datediff(F.to_date(_col(visit_ts)), F.to_date(_col(reserve_ts)))


def strict_iso_date(text: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text to a date, NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


# ---------------------------------------------------------------- forecast ids

def underscore_count(text: ColumnLike) -> Column:
    t = _col(text)
    return F.length(t) - F.length(F.replace(t, F.lit("_"), F.lit("")))


def store_of_id(id_: ColumnLike) -> Column:
    """The store part of ``<store>_<date>``: the text before the second
    underscore (store ids hold exactly one underscore)."""
    return F.substring_index(_col(id_), "_", 2)


def date_token_of_id(id_: ColumnLike) -> Column:
    """The third underscore-separated token; later tokens are ignored."""
    return F.split_part(_col(id_), F.lit("_"), F.lit(3))


def date_of_id(id_: ColumnLike) -> Column:
    """The date part of a forecast id; an id without a valid date there fails
    the job rather than yielding NULL."""
    i = _col(id_)
    d = strict_iso_date(date_token_of_id(i))
    return F.when(
        d.isNull(),
        F.raise_error(F.concat(F.lit("forecast id without a valid yyyy-MM-dd date: "), F.coalesce(i, F.lit("NULL")))),
    ).otherwise(d)


def checked_store_of_id(id_: ColumnLike) -> Column:
    """``store_of_id`` that fails on ids with fewer than two underscores."""
    i = _col(id_)
    return F.when(
        i.isNull() | (underscore_count(i) < 2),
        F.raise_error(F.concat(F.lit("forecast id without a store and date: "), F.coalesce(i, F.lit("NULL")))),
    ).otherwise(store_of_id(i))


def build_id(store: ColumnLike, date: ColumnLike) -> Column:
    """``<store>_<yyyy-MM-dd>``; NULL if either part is NULL."""
    return F.concat(_col(store), F.lit("_"), F.date_format(_col(date), "yyyy-MM-dd"))


# ---------------------------------------------------------------- targets

def log_target(visitors: ColumnLike) -> Column:
    """Training label ln(1 + visitors)."""
    return F.log1p(_col(visitors).cast("double"))


def restore_target(prediction: ColumnLike) -> Column:
    """exp(p) - 1 clipped below at 0; NULL stays NULL, nothing is rounded."""
    v = F.expm1(_col(prediction))
    return F.when(v < 0, F.lit(0.0)).otherwise(v)


# ---------------------------------------------------------------- blends

def blend_arithmetic(x: ColumnLike, y: ColumnLike) -> Column:
    return (_col(x) + _col(y)) / 2


def blend_geometric(x: ColumnLike, y: ColumnLike) -> Column:
    """sqrt(x * y); NULL when the product is negative."""
    p = _col(x) * _col(y)
    return F.when(p >= 0, F.sqrt(p))


def blend_harmonic(x: ColumnLike, y: ColumnLike) -> Column:
    """2 / (1/x + 1/y): 0 when either input is 0, NULL when x + y = 0
    with neither zero, NULL for NULL input."""
    a, b = _col(x), _col(y)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(
        (a == 0) | (b == 0), F.lit(0.0)
    ).when(a + b == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.lit(2.0), F.lit(1.0) / a + F.lit(1.0) / b)
    )
