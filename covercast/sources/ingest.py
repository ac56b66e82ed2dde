"""Ingest: bind the eight raw inputs to their fixed schemas, split each into
kept and rejected rows, write both, and summarise the load.

Each input is scanned once: rows are tagged with the first rule they break
(or none) and written as one Parquet table partitioned by ``status``
(``kept`` / ``rejected``). Readers of the typed table take the ``kept``
partition (partition pruning skips the rest). The quarantine table holds
every rejected row as JSON with its table name and reason, and the summary
is counted from the written tables, not from a second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covercast.functions.columns import date_token_of_id, strict_iso_date
from covercast.schemas import INPUT_SCHEMAS
from covercast.sources.tables import read_table


def _first_failure(*rules: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def rejection_reason(table: str) -> Column:
    """The first rule a row of ``table`` breaks, or NULL."""
    c = F.col
    if table == "air_visit_data":
        return _first_failure(
            (c("air_store_id").isNull(), "null_store"),
            (c("visit_date").isNull(), "null_date"),
            (c("visitors").isNull(), "null_visitors"),
            (c("visitors") < 0, "negative_visitors"),
        )
    if table in ("air_reserve", "hpg_reserve"):
        store = "air_store_id" if table == "air_reserve" else "hpg_store_id"
        return _first_failure(
            (c(store).isNull(), "null_store"),
            (c("visit_datetime").isNull(), "null_visit_datetime"),
            (c("reserve_datetime").isNull(), "null_reserve_datetime"),
        )
    if table in ("air_store_info", "hpg_store_info"):
        store = "air_store_id" if table == "air_store_info" else "hpg_store_id"
        return _first_failure((c(store).isNull(), "null_store"))
    if table == "store_id_relation":
        return _first_failure(
            (c("air_store_id").isNull(), "null_air_store_id"),
            (c("hpg_store_id").isNull(), "null_hpg_store_id"),
        )
    if table == "date_info":
        return _first_failure((c("calendar_date").isNull(), "null_date"))
    if table == "sample_submission":
        return _first_failure(
            (c("id").isNull(), "null_id"),
            (strict_iso_date(date_token_of_id("id")).isNull(), "bad_date"),
        )
    raise KeyError(table)


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The typed, kept rows of one ingested table."""
    cols = [f.name for f in INPUT_SCHEMAS[table].fields]
    schema = StructType([*INPUT_SCHEMAS[table].fields]).add("status", "string")
    return spark.read.schema(schema).parquet(f"{out_dir}/tables/{table}").where(F.col("status") == "kept").select(*cols)


def ingest_inputs(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Ingest every input under ``root`` into ``out_dir``; returns the load
    summary (table_name, rows_read, rows_kept, rows_rejected)."""
    tables = list(INPUT_SCHEMAS)
    bound = {t: read_table(spark, root, t) for t in tables}  # fails fast on schema problems
    for t, df in bound.items():
        reason = rejection_reason(t)
        (
            df.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "kept").otherwise("rejected"))
            .write.mode("overwrite")
            .partitionBy("status")
            .parquet(f"{out_dir}/tables/{t}")
        )
    quarantine = None
    summary = None
    for t in tables:
        cols = [f.name for f in INPUT_SCHEMAS[t].fields]
        # The schema is given, as an empty input leaves no file to read it from.
        schema = StructType([*INPUT_SCHEMAS[t].fields]).add("reason", "string").add("status", "string")
        written = spark.read.schema(schema).parquet(f"{out_dir}/tables/{t}")
        rejected = written.where(F.col("status") == "rejected").select(
            F.lit(t).alias("table_name"), "reason", F.to_json(F.struct(*cols)).alias("row")
        )
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
        counts = written.groupBy().agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col("status") == "kept", 1)).alias("rows_kept"),
        ).select(
            F.lit(t).alias("table_name"),
            "rows_read",
            "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("rows_rejected"),
        )
        summary = counts if summary is None else summary.unionByName(counts)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")
