"""Places of rows in an order, for tables that no task could sort alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.session import stored


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1, in the column ``name``.

    Rows are sorted over ranges, numbered in each and shifted by the rows of earlier
    ranges. They are stored first, since ranges are drawn from a sample.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at, part = F.monotonically_increasing_id() % (1 << 33) + 1, F.spark_partition_id()
    placed = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    placed = stored(placed.withColumns({name: at, "_range": part}), "numbered")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    shifts = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift")
    )
    return placed.join(shifts, "_range").withColumn(name, F.col(name) + F.col("_shift")).drop("_range", "_shift")
