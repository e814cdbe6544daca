"""Lossless JSON Lines exports with a sidecar schema file."""

import logging

from pyspark.sql import DataFrame, SparkSession

from findaid.functions.json import NO_LIMIT
from findaid.sources import files
from findaid.sources.workspace import observe_metrics

logger = logging.getLogger(__name__)

# Spark's default format would truncate timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_json_lines(
    df: DataFrame, folder: str, name: str, compression: str = "gzip"
) -> int:
    """Overwrite `<folder>/<name>/` with JSON Lines, including null fields, and return the row count.

    The field names, types and row count are then written to `<folder>/<name>.schema.json`.
    """
    observed_df, observation = observe_metrics(df, rows="count(*)")
    writer = observed_df.write.options(
        compression=compression, ignoreNullFields=False, **JSON_TIMESTAMP_OPTIONS
    )
    writer.json(f"{folder}/{name}", mode="overwrite")
    fields = [{"name": column, "type": data_type} for column, data_type in df.dtypes]
    files.write_json(
        df.sparkSession,
        f"{folder}/{name}.schema.json",
        {"fields": fields, **observation.get},
    )
    logger.info("Wrote %d rows to %s/%s", observation.get["rows"], folder, name)
    return observation.get["rows"]


def read_json_lines(
    spark: SparkSession, folder: str, name: str, verify: bool = False
) -> DataFrame:
    """Read an export using its schema file. With `verify`, count the rows eagerly and raise on a mismatch."""
    metadata = files.read_json(spark, f"{folder}/{name}.schema.json")
    schema = ", ".join(
        f"`{field['name']}` {field['type']}" for field in metadata["fields"]
    )
    reader = spark.read.schema(schema).options(
        mode="FAILFAST", maxStringLen=NO_LIMIT, **JSON_TIMESTAMP_OPTIONS
    )
    df = reader.json(f"{folder}/{name}")
    if verify and (row_count := df.count()) != metadata["rows"]:
        raise ValueError(
            f"{folder}/{name} holds {row_count} rows, but {metadata['rows']} were written."
        )
    return df


def write_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table `<folder>/<name>/` and return a DataFrame that reads the written files."""
    df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(f"{folder}/{name}", mode="overwrite")
    logger.info("Wrote %s/%s", folder, name)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return stored_df.select(*df.columns) if partition_by else stored_df
