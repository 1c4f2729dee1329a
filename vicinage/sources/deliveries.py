"""Write source files from a table to a landing directory and identify them on read."""

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, regexp_extract, when

_FILES_PER_FOLDER = 100_000
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, is_empty boolean"


def land_files(files: DataFrame, landing_dir: str, suffixes: Sequence[str]) -> int:
    """Write the (`file_id`, `path`, `content`) rows matching `suffixes` to a new shared directory.

    Files are written on executors and named by ID, because source paths may be duplicated or
    unsafe. Each write is atomic, so tasks are safe to retry. Null content produces an empty file.
    Also writes a manifest table to the directory. Returns the number of files written.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_folder(landing_dir)
        for batch in batches:
            relative_paths = []
            for file_id, suffix, content in zip(*batch.columns):
                subdir = file_id.as_py() // _FILES_PER_FOLDER
                relative_paths.append(f"{subdir}/{file_id}{suffix}")
                temp_path = f"{root}/{subdir}/_{uuid.uuid4().hex}"
                file_system.create_dir(f"{root}/{subdir}")
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py() or b"")
                file_system.move(temp_path, f"{root}/{relative_paths[-1]}")
            is_empty = pc.equal(pc.binary_length(batch["content"]), 0).fill_null(True)
            yield pa.record_batch(
                {
                    "file": [f"{landing_dir}/{p}" for p in relative_paths],
                    "is_empty": is_empty,
                }
            )

    file_system, root = open_folder(landing_dir)
    file_system.create_dir(root)
    suffix = coalesce(*(when(col("path").endswith(ext), ext) for ext in suffixes))
    matching_files = files.select("file_id", suffix.alias("suffix"), "content").filter(
        isnotnull("suffix")
    )
    manifest = matching_files.mapInArrow(write_files, _MANIFEST_SCHEMA)
    observation = Observation()
    manifest.observe(observation, count("*").alias("files")).write.parquet(
        f"{landing_dir}/{_MANIFEST}"
    )
    return observation.get["files"]


def list_empty_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each empty `file` listed in the manifest, since file scans skip empty files."""
    try:
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{landing_dir}/{_MANIFEST}"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).selectExpr("'' AS file")
    return manifest.filter("is_empty").select("file")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared directory URI to a PyArrow file system and a path within it."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed_uri.path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def reader_for_suffix(spark: SparkSession, suffix: str) -> DataFrameReader:
    """Return a reader that recursively loads files with the given suffix."""
    return spark.read.options(pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)


def file_number(path: Column | str) -> Column:
    """Extract the file ID from a path ending in a name like '17.csv'; null for any other name."""
    return regexp_extract(path, r"/(-?\d+)\.\w+$", 1).try_cast("long")
