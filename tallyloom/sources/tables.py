"""Access to the warehouse, a directory that stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.schemas import TABLES, Schema, to_ddl


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        get_table_path(data_dir, name)
    )


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several warehouse tables, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def create_empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    return spark.range(1).filter(F.lit(False)).select(*columns)
