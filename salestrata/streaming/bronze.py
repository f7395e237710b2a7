"""Streaming ingestion of landing files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from salestrata.schemas import LOADED_SCHEMA
from salestrata.session import create_empty_df
from salestrata.storage import files


def append_to_bronze(records_df: DataFrame, location: str) -> DataStreamWriter:
    """Append records with their batch timestamp, using the file sink for exactly-once writes."""
    timestamped_df = records_df.withColumn("execution_datetime", current_timestamp())
    return timestamped_df.writeStream.format("parquet").option("path", location)


def read_streamed_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Read all committed batches, or return an empty DataFrame if the stream has never run."""
    if not files.exists(spark, location):
        return create_empty_df(spark, LOADED_SCHEMA)
    return spark.read.schema(LOADED_SCHEMA).parquet(location)
