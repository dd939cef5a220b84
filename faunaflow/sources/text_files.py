"""Read and write whole text files as DataFrame rows, with one subfolder per kind.

Each row is (kind, file_path, file_text), where `file_path` is relative to the kind's subfolder.
Names come from data, so they are percent-encoded on write and decoded on read. This allows any
name to be stored, prevents path traversal and keeps files from being treated as hidden.

Executors list, read and write the files through Arrow. Spark's built-in file sources would hold
all paths on the driver, skip empty files and generate their own output file names.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faunaflow.sources.folders import Folder

# Marks a direct subfolder of a kind as complete (sealed), so it only needs to be listed once.
SEAL_MARKER = "_SEALED"
# Folders with this prefix only group files and are stripped from `file_path`.
DELIVERY_PREFIX = "delivery="

# File systems limit names to 255 bytes, so longer names are split across nested folders.
_MAX_NAME_LENGTH = 240
_CONTINUATION_SEPARATOR = "%/%"
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")
_FILES_PER_BATCH, _PARALLEL_READS = 256, 8
_LISTING_SCHEMA = "kind string, file_path string, arrived_at timestamp_ntz, location string, unit string"


def read_text_files(folder: Folder, condition: Column | str = "true") -> DataFrame:
    """Recursively read non-hidden files, even empty ones, whose kind and path match `condition`."""
    files = list_files(folder).filter(condition).select("kind", "file_path", "location")
    return with_file_text(files, folder)


def list_files(folder: Folder, known_units: DataFrame | None = None) -> DataFrame:
    """List (kind, file_path, arrived_at, location, unit) for files not in `known_units`.

    A file's `unit` is its sealed folder, if any, or else the file itself. Known folders are
    not traversed.
    """

    def exclude_known(df: DataFrame, path_col: str) -> DataFrame:
        if known_units is None:
            return df
        return df.join(
            known_units.select(F.col("unit").alias(path_col)), path_col, "left_anti"
        )

    uri = folder.create().uri
    entries = folder.spark.range(0, 1, 1, 1).mapInArrow(
        partial(_list_kind_folders, uri), "unit string"
    )
    new_entries = exclude_known(entries, "unit").repartition("unit")
    # Files discovered before their folder was sealed are tracked by their own location.
    return exclude_known(
        new_entries.mapInArrow(partial(_list_entries, uri), _LISTING_SCHEMA), "location"
    )


def with_file_text(files: DataFrame, folder: Folder) -> DataFrame:
    """Replace each file's `location` in `folder` with its `file_text` (null if it is missing)."""
    schema = (
        files.drop("location")
        .withColumn("file_text", F.lit(None).cast("string"))
        .schema
    )
    # Set the partition count explicitly: paths are so small that AQE would coalesce to one task.
    repartitioned = files.repartition(
        folder.spark.sparkContext.defaultParallelism, "location"
    )
    return repartitioned.mapInArrow(partial(_read_files, folder.uri), schema)


def write_text_files(files: DataFrame, folder: Folder) -> dict[str, str]:
    """Write each row's text verbatim (null as an empty file) and return a digest per kind."""
    file_hash = F.xxhash64("file_path", "file_text").alias("hash")
    # An Arrow batch would load thousands of whole files into each worker at once. RDD rows are
    # transferred a few megabytes at a time, regardless of the session config.
    rdd = files.select("kind", "file_path", "file_text", file_hash).rdd
    digests = Counter()
    for kind, digest in rdd.mapPartitions(partial(_write_files, folder.uri)).collect():
        digests[kind] ^= digest
    return {kind: f"{digest % 2**64:X}" for kind, digest in digests.items()}


def encode_storage_path(name: str) -> str:
    """Encode a name as the relative path it is stored under."""
    quoted = re.sub(r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=""))
    offsets = range(0, len(quoted), _MAX_NAME_LENGTH)
    return _CONTINUATION_SEPARATOR.join(
        quoted[start : start + _MAX_NAME_LENGTH] for start in offsets
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    file_system, root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return file_system, f"{root.rstrip('/')}/"


def _list_kind_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-hidden top-level entries of each kind's folder."""
    file_system, root = _resolve_filesystem(uri)
    for kind in (
        info for _ in batches for info in file_system.get_file_info(FileSelector(root))
    ):
        if kind.type == FileType.Directory and not _HIDDEN_PATH_PATTERN.search(
            kind.base_name
        ):
            names = (
                info.base_name
                for info in file_system.get_file_info(FileSelector(kind.path))
            )
            units = [
                f"{kind.base_name}/{name}"
                for name in names
                if not _HIDDEN_PATH_PATTERN.search(name)
            ]
            yield pa.record_batch({"unit": pa.array(units, pa.string())})


def _list_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(uri)

    def to_listing_row(file: FileInfo, sealed_folder: str | None) -> dict:
        location = file.path.removeprefix(root)
        kind, _, path = location.replace(_CONTINUATION_SEPARATOR, "").partition("/")
        return {
            "kind": unquote(kind),
            "file_path": unquote(re.sub(f"^{DELIVERY_PREFIX}[^/]*/", "", path)),
            "arrived_at": file.mtime.replace(tzinfo=None),
            "location": location,
            "unit": sealed_folder or location,
        }

    def iter_files(entry: str) -> Iterator[dict]:
        file_infos = [file_system.get_file_info(root + entry)]
        if file_infos[0].type == FileType.Directory:
            file_infos = file_system.get_file_info(
                FileSelector(root + entry, recursive=True)
            )
        is_sealed = any(
            info.path == f"{root}{entry}/{SEAL_MARKER}" for info in file_infos
        )
        for info in file_infos:
            if info.is_file and not _HIDDEN_PATH_PATTERN.search(
                info.path.removeprefix(root)
            ):
                yield to_listing_row(info, entry if is_sealed else None)

    entries = (entry for batch in batches for entry in batch["unit"].to_pylist())
    for files in batched(
        (file for entry in entries for file in iter_files(entry)), _FILES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(files))


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(uri)

    def read_text(location: str) -> str | None:
        try:
            with file_system.open_input_stream(
                root + location, compression=None
            ) as stream:
                return stream.readall().decode(errors="replace")
        except FileNotFoundError:
            return None

    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                files = batch.slice(start, _FILES_PER_BATCH)
                texts = pa.array(
                    pool.map(read_text, files["location"].to_pylist()), pa.string()
                )
                yield files.drop_columns("location").append_column("file_text", texts)


def _write_files(uri: str, files: Iterator[Row]) -> Iterator[tuple[str, int]]:
    file_system, root = _resolve_filesystem(uri)
    # Write to a hidden temp file, then rename. A failed or speculative task may leave the temp
    # file behind, but never a partially written visible file.
    temp_name = f".{uuid.uuid4().hex}"
    created_dirs, digests = set(), Counter()
    for kind, file_path, file_text, digest in files:
        path = f"{root}{encode_storage_path(kind)}/{encode_storage_path(file_path)}"
        parent = path.rpartition("/")[0]
        if parent not in created_dirs:
            file_system.create_dir(parent)
            created_dirs.add(parent)
        with file_system.open_output_stream(f"{parent}/{temp_name}") as stream:
            stream.write((file_text or "").encode())
        file_system.move(f"{parent}/{temp_name}", path)
        digests[kind] ^= digest
    yield from digests.items()
