"""Collocation mining: find the phrases in each language whose words are strongly associated."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fareloom.llm.corpus import repartition_if_small, settle, texts
from fareloom.llm.suffix_trees import partition_vertically, build_subtree_nodes
from fareloom.scale.lookup import join_lookup
from fareloom.scale.ordered import get_top_n_per_group
from fareloom.sources.folders import temporary_folder

UNKNOWN_LANGUAGE = "und"
# Memory available to a task for building the subtrees of one prefix group.
MEMORY_BUDGET_BYTES = 160 * 2**20
# The maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000
# Approximate phrases per bucket in the multi-round top-N. Each bucket's top rows feed the next round.
HEAT_PHRASES = 500_000

_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate phrase thresholds and the number of phrases to return per language.

    A phrase is dropped if a longer one accounts for at least ``nested_pct`` percent of its count.
    """

    max_words: int = 3
    min_count: int = 10
    nested_pct: int = 50
    n_best: int = 2000

    def __post_init__(self) -> None:
        if not 2 <= self.max_words <= 255 or min(self.min_count, self.n_best) < 1:
            raise ValueError(
                f"phrases need 2 to 255 words, and counts must be positive: {self}"
            )


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    budget: int = MEMORY_BUDGET_BYTES,
) -> DataFrame:
    """Return the top phrases per ``lang``, with ``rank``, ``phrase``, four counts and ``score``.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n``
    is the language's total word count. The score is the exact floor of 1,000,000 * a * a / (l * r)
    at the lowest-scoring split point (the first, if tied). Equal scores are ordered by descending
    count, then by phrase bytes. Edge-case rows are handled as in ``count_phrases``. An empty input
    or a language without candidates produces no rows.
    """
    with temporary_folder(docs.sparkSession) as folder:
        counts = count_phrases(docs, config.max_words, config.min_count, budget, folder)
        candidates = settle(_drop_nested_phrases(counts, config), folder)
        top_phrases = _top_phrases_per_language(
            _score_candidates(candidates, counts, folder),
            candidates.count(),
            config.n_best,
        )
        totals = counts.filter(col("n_words") == 0).select(
            "lang", col("count").alias("n")
        )
        columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        return settle(top_phrases.join(totals, "lang").select(*columns))


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int = 1,
    budget: int = MEMORY_BUDGET_BYTES,
    folder: str | None = None,
) -> DataFrame:
    """Return ``n_words`` and ``count`` per ``lang`` and ``phrase`` seen at least ``min_count`` times.

    ASCII letters are lowercased, and phrases never span line breaks or the punctuation ``.,;:!?``.
    Occurrences may overlap. The empty phrase is always included and holds the total word count. A
    null language becomes ``und``, and a null or blank text has no words. Long texts are not
    truncated, duplicate rows are each counted, and ids and other columns are ignored. An empty
    input produces no rows. The result is written to ``folder``, or to a new scratch folder.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    rows = repartition_if_small(
        texts(docs, lang.alias("lang"), xxhash64(lang).alias("lang_hash"))
    )
    rows = rows.drop("doc_id")
    partitioning = partition_vertically(rows, max_words, budget)
    nodes = settle(build_subtree_nodes(rows, partitioning, budget, min_count), folder)
    merged_counts = (
        nodes.filter(~col("is_whole"))
        .groupBy(*_PHRASE_KEY, "n_words")
        .agg(F.sum("count").alias("count"))
        .filter((col("count") >= min_count) | (col("n_words") == 0))
    )
    return (
        nodes.filter("is_whole")
        .drop("is_whole")
        .unionByName(settle(merged_counts, folder))
    )


def _slice_phrase(first: Column | int, n_words: Column | int) -> Column:
    """Extract ``n_words`` words from 1-based ``first``. Unlike ``split``, preserves invalid UTF-8."""
    prefix = call_function(
        "substring_index", col("phrase"), lit(" "), lit(first + n_words - 1)
    )
    return call_function("substring_index", prefix, lit(" "), -lit(n_words))


def _drop_nested_phrases(counts: DataFrame, config: CollocationConfig) -> DataFrame:
    """Return the multi-word phrases not subsumed by a longer phrase, with their count as ``a``."""
    n_words = col("n_words")
    length = col("length")
    subphrases = (
        counts.filter(n_words > 2)
        .withColumn("length", explode(sequence(lit(2), n_words - 1)))
        .withColumn("first", explode(sequence(lit(1), n_words - length + 1)))
        .groupBy("lang", _slice_phrase(col("first"), length).alias("phrase"))
        .agg(F.max("count").alias("longer"))
    )
    return (
        counts.filter(n_words > 1)
        .join(subphrases, _PHRASE_KEY, "left")
        .filter(
            isnull("longer") | (col("longer") * 100 < col("count") * config.nested_pct)
        )
        .select(*_PHRASE_KEY, "n_words", col("count").alias("a"))
    )


def _score_candidates(
    candidates: DataFrame, counts: DataFrame, folder: str
) -> DataFrame:
    """Score each candidate at its lowest-scoring split point.

    A part is at least as frequent as its phrase, so the inner joins to ``counts`` always match.
    """
    n_words = col("n_words")
    split_point = col("cut")

    def join_part_count(splits: DataFrame, count_col: str, part: Column) -> DataFrame:
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(count_col)
        )
        splits = splits.withColumn("part", part)
        return join_lookup(
            splits, part_counts, ["lang", "part"], "inner", ["phrase"]
        ).drop("part")

    counts = settle(
        counts.filter(n_words < candidates.agg(F.max("n_words")).scalar()), folder
    )
    splits = candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    splits = settle(join_part_count(splits, "l", _slice_phrase(1, split_point)), folder)
    splits = join_part_count(
        splits, "r", _slice_phrase(split_point + 1, n_words - split_point)
    )
    decimal_type = "decimal(38, 0)"
    score = expr(
        f"(CAST(a AS {decimal_type}) * a * {SCORE_SCALE}) div (CAST(l AS {decimal_type}) * r)"
    )
    weakest_split = F.min(struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return (
        splits.groupBy(*_PHRASE_KEY, "a")
        .agg(weakest_split)
        .select(*_PHRASE_KEY, "a", "weakest.*")
    )


def _top_phrases_per_language(
    phrases: DataFrame, n_phrases: int, n_best: int
) -> DataFrame:
    """Rank the top ``n_best`` phrases per language without sorting a whole language in one task."""
    order = [desc("score"), desc("a"), "phrase"]
    while (n_buckets := n_phrases // max(HEAT_PHRASES, 2 * n_best)) > 1:
        bucketed = phrases.withColumn("heat", pmod(xxhash64("phrase"), lit(n_buckets)))
        phrases = get_top_n_per_group(bucketed, ["lang", "heat"], order, n_best)
        n_phrases = n_buckets * n_best
    ranked = get_top_n_per_group(phrases, ["lang"], order, n_best)
    return ranked.withColumn("rank", col("place").cast("long"))
