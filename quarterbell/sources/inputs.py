"""Locate and read a job's inputs from its data directory.

An input is a Parquet file or directory named ``<name>.parquet``. Downloads may instead be stored
as raw files in a landing directory named ``<name>``:

* ``api_responses/<endpoint>/<pull id>/<response id>_<status>[_<URL-encoded cursor>].json``
* ``schedule_pages/<path on the site>`` and ``workbook_files/<path on the site>``

Any other file under ``api_responses`` is unrecognized (failure reason ``stray``). It is read as a
row with a null status and its path as the body.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.conventions import HTTP_OK, SITE_URL
from quarterbell.functions.text import null_if_empty
from quarterbell.runtime import checkpoint_without_stats, empty_dataframe
from quarterbell.sources import landed
from quarterbell.sources.schemas import INPUT_SCHEMAS
from quarterbell.storage import Storage

_DOWNLOAD_INPUTS = ("api_responses", "schedule_pages", "workbook_files")
_RESPONSE_PATH_PATTERN = r"\A/[^/]+/([0-9]+)/([0-9]+)_([0-9]{3})(?:_([^/]+))?\.json\z"


def read_input(
    spark: SparkSession, data_dir: str, name: str, site_url: str = SITE_URL
) -> DataFrame:
    """Read the input ``name`` from ``data_dir`` using its declared schema."""
    return read_location(spark, locate_input(spark, data_dir, name), name, site_url)


def locate_input(spark: SparkSession, data_dir: str, name: str) -> str:
    table_path = f"{data_dir}/{name}.parquet"
    is_table = name not in _DOWNLOAD_INPUTS or Storage(spark, table_path).exists(
        table_path
    )
    return table_path if is_table else f"{data_dir}/{name}"


def is_landing_dir(location: str, name: str) -> bool:
    return name in _DOWNLOAD_INPUTS and not location.endswith(".parquet")


def read_location(
    spark: SparkSession, location: str, name: str, site_url: str = SITE_URL
) -> DataFrame:
    """Read the input ``name`` from a ``.parquet`` table or a landing directory."""
    location = str(location).rstrip("/")
    if is_landing_dir(location, name):
        files = checkpoint_without_stats(landed.list_files(spark, location))
        return read_listed_files(files, location, name, site_url)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(location)


def read_listed_files(
    files: DataFrame, landing_dir: str, name: str, site_url: str = SITE_URL
) -> DataFrame:
    """Load a batch or streaming listing of files in ``landing_dir`` as the input ``name``."""
    files = landed.with_content(files, landing_dir, is_html=name == "schedule_pages")
    files = files.withColumn("fetched_at", F.col("modified").cast("timestamp_ntz"))
    if name == "api_responses":
        return _files_to_responses(files)
    downloads = files.select(
        landed.download_id().alias("file_id"),
        F.concat(F.lit(site_url), "path").alias("url"),
        F.lit(HTTP_OK).alias("status"),
        "content",
        "fetched_at",
    )
    if name == "schedule_pages":
        return downloads.withColumnsRenamed({"file_id": "page_id", "content": "html"})
    return downloads


def empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the input's schema, as a placeholder for a disabled input."""
    return empty_dataframe(spark, INPUT_SCHEMAS[name])


def download_failure_reason(payload_col: str) -> Column:
    """Return a download's failure reason (``stray``, ``status`` or ``empty``), or null if none."""
    is_empty = F.coalesce(F.octet_length(payload_col), F.lit(0)) == 0
    reason = F.when(F.isnull("status"), "stray").when(
        F.col("status") != HTTP_OK, "status"
    )
    return reason.when(is_empty, "empty")


def _files_to_responses(files: DataFrame) -> DataFrame:
    pull_id, response_id, status, cursor = (
        F.regexp_extract("path", _RESPONSE_PATH_PATTERN, group) for group in range(1, 5)
    )
    pull_id = pull_id.try_cast("bigint")
    response_id = response_id.try_cast("bigint")
    cursor = F.try_url_decode(cursor)
    is_valid_path = pull_id.isNotNull() & response_id.isNotNull() & cursor.isNotNull()
    # Unrecognized files get a negative ID, which cannot collide with a real response ID.
    fallback_id = landed.download_id().bitwiseOR(F.lit(-(2**63)))
    body = F.make_valid_utf8(F.col("content").cast("string"))
    return files.select(
        F.when(is_valid_path, response_id).otherwise(fallback_id).alias("response_id"),
        F.when(is_valid_path, pull_id).alias("pull_id"),
        null_if_empty(F.regexp_extract("path", r"\A/([^/]+)/", 1)).alias("endpoint"),
        null_if_empty(cursor).alias("sent_key"),
        F.when(is_valid_path, status.try_cast("int")).alias("status"),
        F.when(is_valid_path, body).otherwise(F.col("path")).alias("body"),
        "fetched_at",
    )
