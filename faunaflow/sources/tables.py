"""The input tables and their declared schemas.

A data directory contains one `<table>.parquet` per table, either a file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AUDIT_COLUMNS = ("filename", "amnd_user", "amnd_date")
AUDIT_SCHEMA = "filename string, amnd_user string, amnd_date timestamp_ntz"

SCHEMAS = {
    "catalog_pages": (
        "page_id bigint, run_id bigint, kind string, catalog_url string, url string, "
        "fetched_at timestamp_ntz, declared_count bigint, next_url string, "
        "results array<struct<name: string, url: string>>"
    ),
    "api_responses": (
        "response_id bigint, run_id bigint, kind string, url string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "raw_files": (
        "write_id bigint, kind string, file_path string, written_at timestamp_ntz, file_text string"
    ),
    "landing_files": "file_path string, kind string, arrived_at timestamp_ntz, file_text string",
    "staged_changes": (
        f"change_id bigint, kind string, change_action string, json_data string, {AUDIT_SCHEMA}"
    ),
    "generations": f"generation_id bigint, name string, {AUDIT_SCHEMA}",
    "lookups": f"lookup_id bigint, kind string, name string, {AUDIT_SCHEMA}",
    "creatures": f"creature_id bigint, name string, generation_id bigint, {AUDIT_SCHEMA}",
    "creature_types": "creature_id bigint, type_id bigint",
    "creature_moves": "creature_id bigint, move_id bigint",
    "creature_stats": "creature_id bigint, stat_id bigint, stat_value bigint",
    "creature_past_types": "creature_id bigint, generation_id bigint, type_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and column order, regardless of partition layout."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    return df if df.columns == schema.names else df.select(*schema.names)
