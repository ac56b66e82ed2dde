"""Typed readers for the eight inputs.

Each table lives at ``<root>/<name>.parquet``. Columns are bound by name and
must carry the declared type; a missing or mistyped column fails the read
before any job runs. Only the declared columns are selected, so Parquet
scans read just those (and whatever later projections prune further).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from covercast.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """An input lacks a declared column or carries it with another type."""


def bind_by_name(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the schema's columns by name, failing on missing or mistyped ones."""
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name!r}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    schema = INPUT_SCHEMAS[name]
    return bind_by_name(spark.read.parquet(table_path(root, name)), schema, name)


@dataclass(frozen=True)
class Inputs:
    """The eight inputs of one forecasting run, as lazy DataFrames."""

    air_visit_data: DataFrame
    air_reserve: DataFrame
    hpg_reserve: DataFrame
    air_store_info: DataFrame
    hpg_store_info: DataFrame
    store_id_relation: DataFrame
    date_info: DataFrame
    sample_submission: DataFrame


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    """Bind all eight inputs under ``root``; nothing is scanned yet."""
    return Inputs(**{name: read_table(spark, root, name) for name in INPUT_SCHEMAS})
