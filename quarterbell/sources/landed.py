"""List and read landing directories of downloaded files in Spark tasks, without skipping any file.

Spark's built-in file sources skip empty files and names that begin with ``_`` or ``.``. A site
mirror contains such names, and an empty file is a failed download that must be reported.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbell.runtime import get_shuffle_partitions
from quarterbell.storage import Storage, open_in_task

FILE_LISTING_SCHEMA = "path string, size bigint, modified timestamp"

_FILE_ENTRY_TYPE = pa.struct(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)
_DISTRIBUTED_LISTING_DEPTH = 2
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20
_META_CHARSET_PATTERN = re.compile(
    rb"""<meta[^<>]*charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
# The usual encoding of Japanese pages that are not UTF-8: Shift_JIS with its common extensions.
_JAPANESE_CHARSET = "cp932"


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the files under ``directory`` as ``FILE_LISTING_SCHEMA``; paths begin with a slash.

    Subdirectories of the first levels are distributed across tasks, which list them recursively.
    Every action repeats the listing, so materialize the result if several need a consistent view.
    """
    storage = Storage(spark, directory)
    if not storage.is_folder(directory):
        raise FileNotFoundError(f"no table and no folder at {directory}")
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' as path", "bigint(null) as size", "timestamp(null) as modified"
    )
    for depth in range(_DISTRIBUTED_LISTING_DEPTH + 1):
        expand = partial(
            _expand_directories,
            root=storage.qualify(directory),
            recursive=depth == _DISTRIBUTED_LISTING_DEPTH,
        )
        if depth:
            entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
        entries = entries.mapInArrow(expand, FILE_LISTING_SCHEMA)
    return entries


def with_content(files: DataFrame, directory: str, is_html: bool = False) -> DataFrame:
    """Add each listed file's ``content``: bytes, or text for HTML; null if the file is missing.

    The column is evaluated lazily, so a file is opened only if its row passes the job's filters
    and its content is used.
    """
    root = Storage(files.sparkSession, directory).qualify(directory)
    decode, data_type = (page_text, pa.string()) if is_html else (bytes, pa.binary())

    @F.arrow_udf(str(data_type))
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = open_in_task(root)
        for paths in batches:
            contents, n_bytes = [], 0
            for path in paths.to_pylist():
                try:
                    with fs.open_input_file(base_path + path) as file:
                        contents.append(decode(file.read()))
                        n_bytes += file.size()
                except FileNotFoundError:
                    contents.append(None)
                if n_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, data_type)
                    contents, n_bytes = [], 0
            yield pa.array(contents, data_type)

    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return repartitioned.withColumn("content", read_files("path"))


def download_id() -> Column:
    """Return an ID for one version of a listed file; a re-download to its path gets a new ID."""
    return F.xxhash64("path", "size", "modified")


def page_text(content: bytes) -> str:
    """Decode an HTML page, trying UTF-8, then its declared charset, then Shift_JIS (cp932)."""
    declared_charsets = [
        name.decode() for name in _META_CHARSET_PATTERN.findall(content)[:1]
    ]
    for charset in ["utf-8", *declared_charsets, _JAPANESE_CHARSET]:
        try:
            return content.decode(charset)
        except (UnicodeError, LookupError):
            continue
    return content.decode(errors="replace")


def _expand_directories(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file rows through, and replace each directory row (null size) with its entries."""
    fs, base_path = open_in_task(root)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for directory in batch["path"].filter(batch["size"].is_null()).to_pylist():
            selector = FileSelector(
                base_path + directory, allow_not_found=True, recursive=recursive
            )
            entries = (
                (entry.path.removeprefix(base_path), entry.size, entry.mtime)
                for entry in fs.get_file_info(selector)
                if entry.is_file or (entry.type == FileType.Directory and not recursive)
            )
            for chunk in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunk, _FILE_ENTRY_TYPE)
                ).cast(batch.schema)
