"""Schema validation using Parquet footers, since Spark silently reads a missing column as null."""

import json
import string
import sys
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

# Reading this many footers on the driver is faster than starting a job. Also the thread pool size.
MAX_DRIVER_FILES = 16

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def require_columns(files: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if a file lacks a column or a nested field. ``files`` holds their URIs.

    Footers are read on executors, and each task reports only its first invalid file. Files that
    PyArrow cannot open, e.g. on a Hadoop-only file system, fall back to ``require_columns_of_few``.
    """

    def check_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suspect_files = _find_suspect_files(
            (uri for batch in batches for uri in batch[0].to_pylist()), schema
        )
        yield pa.record_batch({"file": pa.array(suspect_files, pa.string())})

    suspect_files = (
        files.distinct().mapInArrow(check_partition, "file string").collect()
    )
    require_columns_of_few(
        files.sparkSession, [row.file for row in suspect_files], schema
    )


def require_columns_of_few(
    spark: SparkSession, files: Collection[str], schema: StructType
) -> None:
    """Run the ``require_columns`` check on the driver through Hadoop, without a Spark job."""
    if not files:
        return
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    parquet = jvm.org.apache.parquet.hadoop
    datasources = jvm.org.apache.spark.sql.execution.datasources
    converter = datasources.parquet.ParquetToSparkSchemaConverter(spark._jconf)
    to_uri = jvm.java.net.URI
    to_path = jvm.org.apache.hadoop.fs.Path
    to_input_file = parquet.util.HadoopInputFile.fromPath
    open_reader = parquet.ParquetFileReader.open

    def check_file(file: str) -> None:
        reader = open_reader(to_input_file(to_path(to_uri(file)), hadoop_conf))
        try:
            schema_json = converter.convert(reader.getFileMetaData().getSchema()).json()
        finally:
            reader.close()
        if missing_fields := _find_missing_fields(
            schema, StructType.fromJson(json.loads(schema_json))
        ):
            raise ValueError(f"{file} lacks the columns {', '.join(missing_fields)}")

    with ThreadPoolExecutor(MAX_DRIVER_FILES) as pool:
        list(
            pool.map(check_file, files)
            if len(files) > MAX_DRIVER_FILES
            else map(check_file, files)
        )


def _find_suspect_files(files: Iterator[str], schema: StructType) -> list[str]:
    """Return the first file missing a column, or all files from the first unreadable one onward."""
    for uri in files:
        arrow_uri = quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
        try:
            fs, path = FileSystem.from_uri(arrow_uri)
            file_schema = from_arrow_schema(pq.read_schema(path, filesystem=fs))
        except (OSError, TypeError, pa.ArrowException):
            return [uri, *files]
        if _find_missing_fields(schema, file_schema):
            return [uri]
    return []


def _find_missing_fields(expected: StructType, actual: StructType) -> list[str]:
    actual_fields = set(_field_paths(actual))
    return [name for name in _field_paths(expected) if name not in actual_fields]


def _field_paths(kind: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(kind, ArrayType):
        yield from _field_paths(kind.elementType, prefix)
    elif isinstance(kind, StructType):
        for field in kind:
            path = prefix + field.name.lower()
            yield path
            yield from _field_paths(field.dataType, f"{path}.")
