"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covercast.session import new_run_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the stored table.

    Later steps then start from files that outlive any executor, and a
    costly pass over the texts runs once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables in the shared folder, deleted by the job that wrote them once nothing reads them.

    Spark keeps the shuffle files of a query until the driver's JVM has collected what refers to them. With
    much memory that may take as long as the job, so a collection is asked for whenever a table has been stored.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, {}

    def written(self, df: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(self._spark, name)
        df.write.parquet(path)
        self._paths[name] = path
        stored = self._spark.read.schema(df.schema).parquet(path)
        del df
        self._spark.sparkContext._jvm.System.gc()
        return stored

    def delete(self) -> None:
        """Delete all tables written so far. Tables made from them must have been stored before."""
        context = self._spark.sparkContext
        for name in list(self._paths):
            path = context._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
