"""Readers for the stored tables: landed history, ledger, catalogue definitions and saved responses.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder. Reads project the
documented columns so scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each stored table, in their documented order.
OBSERVATION_COLUMNS = [
    "batch_id", "vector_id", "ref_period", "value", "decimals", "scalar_factor_code",
    "symbol_code", "status_code", "release_time",
]
LEDGER_COLUMNS = ["batch_id", "started_at", "finished_at", "mode", "latest_n", "status"]
DEFINITION_COLUMNS = [
    "vector_id", "group_name", "table_id", "geography", "indicator", "industry", "naics_code", "sector",
]
DATA_RESPONSE_COLUMNS = ["fetch_id", "vector_id", "fetched_at", "requested_n", "status", "object_json"]
TITLE_RESPONSE_COLUMNS = ["vector_id", "fetched_at", "status", "object_json"]

TABLE_COLUMNS = {
    "observations": OBSERVATION_COLUMNS,
    "load_batches": LEDGER_COLUMNS,
    "series_definitions": DEFINITION_COLUMNS,
    "data_responses": DATA_RESPONSE_COLUMNS,
    "title_responses": TITLE_RESPONSE_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table, projected onto its documented columns."""
    df = spark.read.parquet(table_path(folder, name))
    columns = TABLE_COLUMNS.get(name)
    return df.select(*columns) if columns else df


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_batches")


def definitions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_definitions")


def data_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "data_responses")


def title_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_responses")
