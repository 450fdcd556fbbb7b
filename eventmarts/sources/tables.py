"""Scans of the input tables with declared schemas.

Each reader takes the folder that holds the tables and returns a lazy scan;
filters and projections applied later reach the Parquet reader.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from eventmarts import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages of every run (bronze)."""
    return read_table(spark, tables_dir, "raw_events", schemas.BRONZE_SCHEMA)


def read_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a batch of broker records."""
    return read_table(spark, tables_dir, "topic_records", schemas.RECORD_SCHEMA)


def read_run_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_registry", schemas.RUN_REGISTRY_SCHEMA)


def read_rule_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rule_profiles", schemas.RULE_PROFILE_SCHEMA)


def read_case_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_outcomes", schemas.CASE_OUTCOME_SCHEMA)


def read_stream_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_commits", schemas.STREAM_COMMIT_SCHEMA)
