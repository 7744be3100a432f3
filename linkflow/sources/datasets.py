"""Read a dataset: a folder containing the :data:`linkflow.schema.TABLES` tables as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from linkflow import schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schema.to_ddl(schema.TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
