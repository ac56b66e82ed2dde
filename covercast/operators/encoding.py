"""Label codes: a category's code is the 0-based rank of its text among the
sorted distinct values of the fitted rows (binary, i.e. code-point, order;
case, spaces and accents make values distinct). NULL text gets a NULL code.

The rank is computed without bringing the values to one task or to Spark's
driver: distinct values are sorted over ranges of about equal size, numbered
inside each range, and shifted by the number of values in all earlier ranges.
Spark compares strings by code point, so this order is the codes' order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covercast.session import stored


def rank_codes(values: DataFrame, column: str, code_column: str = "code") -> DataFrame:
    """``(column, code_column)`` for each distinct non-NULL value of ``column``.

    The sorted values are stored first: ranges are drawn from a sample, and both
    the numbers and the shifts must come from the same ones."""
    ranges = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    placed = stored(
        distinct.repartitionByRange(ranges, column).sortWithinPartitions(column).select(
            column,
            F.spark_partition_id().alias("_range"),
            # The lower 33 bits number the rows of a partition.
            (F.monotonically_increasing_id() % (1 << 33)).alias("_place"),
        ),
        "ranks",
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    shifts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift")
    )
    return placed.join(shifts, "_range").select(column, (F.col("_place") + F.col("_shift")).cast("int").alias(code_column))


def encode_column(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Replace ``column`` by its code from ``codes`` (``column``, ``code``);
    values without a code become NULL."""
    coded = codes.withColumnRenamed("code", "_code")
    other = [c for c in df.columns]
    return df.join(coded, column, "left").select(
        *[F.col("_code").alias(column) if c == column else F.col(c) for c in other]
    )


def calendar_codes(date_info: DataFrame) -> DataFrame:
    """One row per calendar day: ``visit_date``, coded weekday name, holiday flag.
    Weekday names are coded among all calendar rows, so Friday is 0 and
    Wednesday 6 with the English names."""
    codes = rank_codes(date_info, "day_of_week")
    return encode_column(date_info, "day_of_week", codes).select(
        F.col("calendar_date").alias("visit_date"), "day_of_week", "holiday_flg"
    )


def genre_area_codes(store_info: DataFrame, stores: DataFrame, coded: DataFrame | None = None) -> DataFrame:
    """Genre and area codes fitted on the info rows of ``stores`` only; one row
    per store of ``stores``, or of ``coded`` if given; stores without info, and names that none of
    ``stores`` has, get NULL codes."""
    fitted = store_info.join(stores.select("air_store_id"), "air_store_id", "left_semi")
    genre = rank_codes(fitted, "air_genre_name")
    area = rank_codes(fitted, "air_area_name")
    info = (stores if coded is None else coded).select("air_store_id").join(
        (fitted if coded is None else store_info).select("air_store_id", "air_genre_name", "air_area_name"), "air_store_id", "left"
    )
    info = encode_column(info, "air_genre_name", genre)
    return encode_column(info, "air_area_name", area)
