"""Read the input tables of a data folder with their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import StructType

from fareloom.functions import row_hash
from fareloom.sources import folders, schemas
from fareloom.sources.footers import (
    MAX_DRIVER_FILES,
    require_columns,
    require_columns_of_few,
)
from fareloom.sources.schemas import (
    COMMIT,
    DATE,
    COMMIT_SCHEMA,
    LINEAGE,
    LONG,
    build_schema,
)

# Marker file for a commit whose date partitions overwrite those of all earlier commits.
REPLACING_MARKER = "_replacing"
# The first commit creates a file with this prefix and a random suffix. It survives appends,
# compaction and corrections, so it distinguishes the table from another at the same path.
TABLE_ID_PREFIX = "_table-"
# Log ids may have gaps, so a search for the latest rows starts with this many ids per row.
IDS_PER_ROW = 16
# Externally delivered tables and their required columns, without which rows would be lost.
LANDING_SCHEMAS = {
    "responses": schemas.RESPONSE_PRICES,
    "landed_lines": schemas.LANDED_LINES,
    "fare_export": schemas.FARE_EXPORT,
}


class Position(NamedTuple):
    """A position in a table's commit history: the table id and a commit number."""

    table: str
    commit: int

    def leads_to(self, other: "Position | None") -> bool:
        """Return whether ``other`` is at or after this position in the same table."""
        return (
            other is not None
            and other.table == self.table
            and other.commit >= self.commit
        )


def table_path(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory within a data folder."""
    return f"{folder}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, parts: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet with a declared schema, failing on missing paths or corrupt files.

    If ``parts`` lists subdirectories of the path, only those are listed and read.
    """
    reader = spark.read.schema(schema).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return (
        reader.option("basePath", path).parquet(*parts)
        if parts
        else reader.parquet(path)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty, typed DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def compute_checksum(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of row hashes, which are sensitive to null positions."""
    hash_sum = F.sum(row_hash(*df.columns).cast("decimal(38,0)"))
    n_rows, total = df.agg(count("*"), zeroifnull(hash_sum)).first()
    return n_rows, int(total)


def list_commit_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Map commit numbers to folders in ascending order; empty for a plain or missing table."""
    commit_folders = folders.glob_paths(spark, f"{path}/{COMMIT}=*")
    return dict(
        sorted((int(folder.rpartition("=")[2]), folder) for folder in commit_folders)
    )


def get_head_position(spark: SparkSession, path: str) -> Position | None:
    """Return the position of a table's latest commit, if any, without opening any commit."""
    if not (commits := list_commit_folders(spark, path)):
        return None
    id_files = folders.glob_paths(spark, f"{path}/{TABLE_ID_PREFIX}*")
    return Position(
        "+".join(sorted(file.rpartition("/")[2] for file in id_files)), max(commits)
    )


def get_read_position(df: DataFrame) -> Position | None:
    """Return the table's head position at the time ``read_table`` created this DataFrame."""
    metadata = df.schema[COMMIT].metadata if COMMIT in df.columns else None
    return Position(**metadata) if metadata else None


def list_replacing_commits(spark: SparkSession, path: str) -> list[int]:
    """List the compaction and correction commits whose superseded files may still exist."""
    markers = folders.glob_paths(spark, f"{path}/{COMMIT}=*/{REPLACING_MARKER}")
    return sorted(
        int(marker.split("/")[-2].removeprefix(f"{COMMIT}=")) for marker in markers
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    extra_schema: StructType = StructType(),
    parts: Sequence[str] | None = None,
) -> DataFrame:
    """Read plain Parquet files, or a commit-based table along with its lineage columns.

    A commit-based table also includes the ``extra_schema`` columns and can be restricted to the
    folders in ``parts``. A date-partitioned table keeps that column to allow partition pruning.
    """
    read_schema = build_schema(schema, extra_schema, LINEAGE)
    if parts is None or parts:
        df = read_parquet(spark, path, read_schema, parts or ())
    else:
        df = empty_table(spark, read_schema).withColumn(COMMIT, lit(None))
    if COMMIT not in df.columns:
        return df.select(
            [name for name in df.columns if name in (*schema.names, "fetch_date")]
        )
    for commit in (
        list_replacing_commits(spark, path) if "fetch_date" in df.columns else ()
    ):
        days = folders.list_partition_values(
            spark, f"{path}/{COMMIT}={commit}", "fetch_date"
        )
        df = df.filter((col(COMMIT) >= commit) | ~col("fetch_date").isin(days))
    head, df = get_head_position(spark, path), df.withColumn(
        COMMIT, col(COMMIT).cast(LONG)
    )
    return df.withMetadata(COMMIT, head._asdict() if head else {})


def read_since(
    spark: SparkSession, path: str, position: Position | None, schema: StructType
) -> DataFrame:
    """Read the commits after ``position``, or all commits if it does not belong to this table.

    The schema must include the partition column, which cannot be inferred from empty commits.
    """
    while True:
        head, parts = get_head_position(spark, path), None
        if position is not None and position.leads_to(head):
            commits = list_commit_folders(spark, path).items()
            parts = [folder for commit, folder in commits if commit > position.commit]
        df = read_table(spark, path, schema, COMMIT_SCHEMA, parts)
        # Retry after a concurrent commit, which may have moved rows out of the listed commits.
        if get_read_position(df) == head:
            return df


@dataclass(frozen=True)
class Tables:
    """Accessors for the tables of a data folder. Each access lists the table's files again.

    ``folder`` may be a comma-separated list; a table is read from the first folder that has it.
    Spark reads a column missing from a file as null. With ``strict`` that is an error instead: all
    files of a landing table are validated, and one file of any other table that is not in a store.
    """

    spark: SparkSession
    folder: str
    strict: bool = False

    def _path(self, name: str) -> str:
        search_folders = self.folder.split(",") if "," in self.folder else []
        paths = (table_path(folder, name) for folder in search_folders)
        existing_paths = (path for path in paths if folders.exists(self.spark, path))
        return next(existing_paths, table_path(self.folder, name))

    def _read(
        self, name: str, schema: StructType, *extra_schemas: StructType
    ) -> DataFrame:
        df = read_table(self.spark, self._path(name), schema, *extra_schemas)
        if self.strict and (name in LANDING_SCHEMAS or COMMIT not in df.columns):
            files = df._jdf.inputFiles()
            if name not in LANDING_SCHEMAS:
                require_columns_of_few(self.spark, list(files[:1]), schema)
            elif len(files) <= MAX_DRIVER_FILES:
                require_columns_of_few(self.spark, list(files), LANDING_SCHEMAS[name])
            else:
                require_columns(df.select("_metadata.file_path"), LANDING_SCHEMAS[name])
        return df

    def location(self, name: str) -> str:
        """Return the path from which a table is read."""
        return self._path(name)

    def stamp(self, name: str) -> list:
        """Return a fingerprint for change detection: the table's head position or checksum."""
        return list(
            get_head_position(self.spark, self._path(name))
            or compute_checksum(getattr(self, name))
        )

    def fares_since(self, position: Position | None) -> DataFrame:
        """Return the fare history that an incremental consumer at ``position`` needs to read."""
        path = self._path("fares")
        if get_head_position(self.spark, path) is None:
            return self.fares
        return read_since(
            self.spark, path, position, build_schema(schemas.FARES, fetch_date=DATE)
        )

    def log_tail(self, n: int) -> DataFrame:
        """Return a subset of the fetch log that includes its ``n`` highest ids.

        In a store the subset is small, because no id exceeds its commit number. All rows above a
        given id are therefore in the commits above it, and older commits are read only if those
        rows are too few.
        """
        path = self._path("fetch_log")
        commits = list_commit_folders(self.spark, path)
        for lower_bound in _get_descending_id_bounds(list(commits), n * IDS_PER_ROW):
            parts = [
                folder for commit, folder in commits.items() if commit > lower_bound
            ]
            recent_df = read_table(self.spark, path, schemas.FETCH_LOG, parts=parts)
            if (tail_df := recent_df.filter(col("id") > lower_bound)).count() >= n:
                return tail_df
        return self.fetch_log

    @property
    def fares(self) -> DataFrame:
        """The fare history: one row per observed offer."""
        return self._read("fares", schemas.FARES, schemas.PROVENANCE)

    @property
    def fare_archive(self) -> DataFrame:
        """A longer, downsampled fare history that predates the stored one."""
        return self._read("fare_archive", schemas.FARE_ARCHIVE)

    @property
    def fetch_log(self) -> DataFrame:
        """One row per request with its outcome."""
        return self._read("fetch_log", schemas.FETCH_LOG)

    @property
    def responses(self) -> DataFrame:
        """Search results awaiting ingestion: one row per delivery of a request."""
        return self._read("responses", schemas.RESPONSES)

    @property
    def response_prices(self) -> DataFrame:
        """Responses with each flight projected to its price field.

        Spark does not prune nested fields through array functions, so the narrower schema is
        needed to avoid reading and shuffling the other six flight fields.
        """
        return self._read("responses", schemas.RESPONSE_PRICES)

    @property
    def landed_lines(self) -> DataFrame:
        """Search results as raw JSON text, one row per line."""
        return self._read("landed_lines", schemas.LANDED_LINES)

    @property
    def fare_export(self) -> DataFrame:
        """A dump of older fare history in which every column except the id is a string."""
        return self._read("fare_export", schemas.FARE_EXPORT)

    @property
    def routes(self) -> DataFrame:
        """The configured route list, which may contain duplicate routes."""
        return self._read("routes", schemas.ROUTES)

    @property
    def key_routes(self) -> DataFrame:
        """The route watchlist."""
        return self._read("key_routes", schemas.KEY_ROUTES)

    @property
    def runs(self) -> DataFrame:
        """One row per collection run."""
        return self._read("runs", schemas.RUNS)

    @property
    def fx_quotes(self) -> DataFrame:
        """Daily closing exchange rates by ticker."""
        return self._read("fx_quotes", schemas.FX_QUOTES)

    @property
    def load_factors(self) -> DataFrame:
        """The published share of seats filled, by month."""
        return self._read("load_factors", schemas.LOAD_FACTORS)


def _get_descending_id_bounds(commits: list[int], n_ids: int) -> list[int]:
    """Return lower id bounds: ``n_ids`` below the latest commit, then exponentially further back."""
    if not commits:
        return []
    first_bound = commits[-1] - n_ids
    older_commits = (
        commits[-(2**power)] for power in range(1, len(commits).bit_length())
    )
    return [first_bound, *(commit for commit in older_commits if commit < first_bound)]
