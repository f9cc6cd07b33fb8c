"""Corpus table readers and DataFrame helpers shared by several operators."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    crc32,
    desc,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from fareloom.scale.sizing import is_file_scan
from fareloom.sources.folders import stage, temporary_folder
from fareloom.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace (space, and tab to carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Narrow numeric rows are broadcast up to this row count; larger inputs use a shuffle join.
MAX_BROADCAST_ROWS = 500_000
# Inputs up to this size with fewer splits than cores are repartitioned before expensive work.
MAX_SPREAD_BYTES = 24 * 2**20
# Upper bound on the task count, regardless of the number of groups.
MAX_TASKS = 200_000
# A sampled text is capped at 1 / MIN_SAMPLED_TEXTS of its group's budget, or its fair share if larger.
MIN_SAMPLED_TEXTS = 32
# An over-budget text is reduced to at most MAX_EXCERPTS excerpts, or fewer of about MIN_EXCERPT_BYTES.
MAX_EXCERPTS = 64
MIN_EXCERPT_BYTES = 2048

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of the config values saved by in-flight writes. Only the first is the user's.
_saved_conf_values: dict[SparkSession, list[str]] = {}
_conf_lock = Lock()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(folder, "documents"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(folder, "labels"))


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(folder, "embeddings"))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns."""
    return docs.select(doc_id(), text_or_empty().alias("text"), *extra_cols)


def select_valid_utf8_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like ``texts``, but replace invalid UTF-8 with U+FFFD for character-level processing."""
    return texts(docs, *extra_cols).withColumn("text", make_valid_utf8("text"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small corpus with few input splits across all cores. Leave a large one as is."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes > MAX_SPREAD_BYTES or len(rows.inputFiles()) > 1:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "doc_id")


def settle(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise rows to shared storage, read them back, and delete the upstream shuffle files.

    Spark would otherwise keep those files until a later garbage collection. With eager cleanup, a
    pipeline's peak disk usage is that of its largest step rather than the sum of all steps.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return stage(rows, folder)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, and restore the setting once the last thread using it exits."""
    with _conf_lock:
        _saved_conf_values.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_conf_values[spark].pop())
            if not _saved_conf_values[spark]:
                del _saved_conf_values[spark]


def repartition_for_tasks(rows: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into about ``n_tasks`` tasks, as Spark sizes by bytes, not compute."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, min(n_tasks, MAX_TASKS)), *keys)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if there are few enough, to avoid shuffling the texts."""
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def row_key(*content: Column) -> Column:
    """Build a join key from the id and a content hash. As a struct, it also matches on null ids."""
    return struct(doc_id(), xxhash64(*content).alias("content")).alias("row_key")


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that separates even duplicate rows and is deterministic across task retries.

    File scans have a stable row order, so each row gets its own salt. For other inputs only the
    partition id is stable, which still limits the rows per salt to one partition.
    """
    return monotonically_increasing_id() if is_file_scan(rows) else spark_partition_id()


def join_decisions(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Join each decision on its unique ``row_key`` to one full document, held in the struct ``row``.

    Documents are deduplicated by key; Spark drops the duplicates before the shuffle.
    """
    row_num = row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    # Match the key types, or the join would add a cast and shuffle the documents a second time.
    key = key.cast(decisions.schema["row_key"].dataType).alias("row_key")
    return (
        docs.select(key, struct("*").alias("row"))
        .withColumn("place", row_num)
        .filter(col("place") == 1)
        .drop("place")
        .join(decisions, "row_key")
    )


def bounded_sample(
    rows: DataFrame,
    cost: Column,
    max_rows: int,
    max_cost: int,
    per: str | None = None,
    ending: bytes = b"\n",
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, with a total cost of at most about ``max_cost``.

    ``per`` stratifies the sample: the row and cost budgets are split evenly across that column's
    values so that each is represented. To stop a long ``text`` from using up the budget, it is
    reduced to evenly spaced excerpts, each terminated by ``ending`` and a multiple of its length.
    Duplicate rows are sampled once. The result has a unique ``draw`` column to sort by.
    """
    rows = rows.withColumn("draw", shiftrightunsigned(xxhash64("doc_id", "text"), 1))
    costs = rows.groupBy("draw").agg(
        F.max(cost).alias("cost"), F.min(per or lit(0)).alias("per")
    )
    with temporary_folder(rows.sparkSession) as folder:
        costs = settle(costs, folder)
        group_sizes = (
            costs.groupBy("per").count().orderBy(desc("count"), "per").limit(max_rows)
        )
        # The hash scaled to [0, 1), times the group size, approximates the row's rank in its group.
        approx_rank = col("draw") / 2.0**63 * col("count")
        prefiltered = costs.join(broadcast(group_sizes), "per").filter(
            approx_rank <= 2 * max_rows + 30
        )
        candidates = prefiltered.orderBy(approx_rank, "draw").limit(max_rows).collect()
    fractions = _compute_sample_fractions(candidates, max_cost)
    sampled = rows.filter(expr(f"draw IN ({', '.join(map(str, fractions)) or 'NULL'})"))
    sampled = sampled.dropDuplicates(["draw"])
    if map_entries := [
        f"{draw}L, {fraction}D" for draw, fraction in fractions.items() if fraction < 1
    ]:
        fraction = expr(f"map({', '.join(map_entries)})[draw]")
        excerpts = _extract_excerpts(col("text").cast("binary"), fraction, ending)
        if dict(rows.dtypes)["text"] != "binary":
            excerpts = make_valid_utf8(excerpts.cast("string"))
        sampled = sampled.withColumn(
            "text", when(fraction.isNull(), col("text")).otherwise(excerpts)
        )
    return sampled


def _compute_sample_fractions(candidates: list[Row], max_cost: int) -> dict[int, float]:
    """Map each ``draw`` to the fraction of its text to keep, allocating the budget in input order."""
    costs_by_group, fractions = defaultdict(dict), {}
    for row in candidates:
        costs_by_group[row.per][row.draw] = max(row.cost, 1)
    group_budget = _max_min_fair_share(
        (sum(costs.values()) for costs in costs_by_group.values()), max_cost
    )
    for costs in costs_by_group.values():
        remaining = group_budget
        per_text_cap = max(
            _max_min_fair_share(costs.values(), remaining),
            remaining / MIN_SAMPLED_TEXTS,
        )
        for draw, cost in costs.items():
            if allocated := min(cost, per_text_cap, remaining):
                fractions[draw], remaining = allocated / cost, remaining - allocated
    return fractions


def _max_min_fair_share(demands: Iterable[float], total: float) -> float:
    """Return the cap per demand when ``total`` is split evenly and unused shares are redistributed."""
    demands, remaining = sorted(demands), total
    for n_satisfied, demand in enumerate(demands):
        if demand * (len(demands) - n_satisfied) > remaining:
            return remaining / (len(demands) - n_satisfied)
        remaining -= demand
    return total


def _extract_excerpts(data: Column, share: Column, ending: bytes) -> Column:
    """Extract the fraction ``share`` of ``data`` as evenly spaced excerpts, each with ``ending``."""
    n_units = length(data) / len(ending)
    target_count = ceil(length(data) * share / MIN_EXCERPT_BYTES)
    n_excerpts = greatest(least(target_count, lit(MAX_EXCERPTS)), lit(1))

    def append_excerpt(acc: Column, index: Column) -> Column:
        start, size = (
            floor(factor * n_units / n_excerpts) * len(ending)
            for factor in (index, share)
        )
        return concat(acc, substring(data, start + 1, size), lit(ending))

    return aggregate(sequence(lit(0), n_excerpts - 1), lit(b""), append_excerpt)
