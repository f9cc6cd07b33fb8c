"""Mix sources to target weights with exact word budgets, using only Spark SQL.

Each document gets a pseudo-random sort key from a hash. Each source is sampled in key order, over
multiple epochs if needed, until its word budget is reached. A document's word offset is a two-level
prefix sum: within its key range, and over the totals of the preceding ranges. No single task has to
process an entire source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fareloom.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    row_key,
    settle,
    text_or_empty,
    join_decisions,
)
from fareloom.scale.ordered import with_row_number

# Split each source into at least MIN_RANGES key ranges, or more if they would exceed RANGE_ROWS.
MIN_RANGES = 1024
RANGE_ROWS = 200_000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for the mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The total budget is ``share`` times the
    corpus word count. Each source is capped at ``max_epochs`` times its own word count, and any
    excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_epochs: float = 2
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``row_key`` per row.
    Sizes are word counts; null or empty text has size 0 and is never sampled. Within a source,
    ``taken`` sums to the rounded target, so one document per source may be partially sampled. A null
    source is its own group, and duplicate rows and null IDs are treated like any other document.
    Columns other than ID, text and source are ignored. Empty input returns no rows. The result
    depends only on the input rows and the seed.
    """
    doc_sizes_df = settle(
        docs.select(
            _row_key(),
            struct(
                isnull("source").alias("is_null"), _source_column().alias("name")
            ).alias("source"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    range_bits = (max(MIN_RANGES, doc_sizes_df.count() // RANGE_ROWS) - 1).bit_length()
    sort_key = xxhash64(lit(config.seed), "row_key")
    keyed_df = doc_sizes_df.withColumns(
        {"key": sort_key, "range": shiftright(sort_key, 64 - range_bits)}
    )
    range_sizes_df = settle(
        keyed_df.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    range_offsets_df = range_sizes_df.select(
        "source",
        "range",
        _cumulative_words_before(["source"], ["range"]).alias("range_start"),
    ).join(_compute_source_targets(range_sizes_df, config), "source")

    size = col("size")
    source_size = greatest("source_size", lit(1))
    budget = F.round("target").cast("long")
    full_epochs = call_function("div", budget, source_size)
    word_offset = col("range_start") + _cumulative_words_before(
        ["source", "range"], ["key", "row_key"]
    )
    partial_epoch_words = greatest(
        lit(0), least(size, budget % source_size - word_offset)
    )
    return keyed_df.join(range_offsets_df, ["source", "range"]).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (full_epochs * size + partial_epoch_words).alias("taken"),
        "row_key",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document, with all its columns, once per epoch in which it is sampled.

    The copy that exhausts a source's budget is truncated after its last sampled word, and
    ``n_chars`` is updated if that column exists. Edge cases are handled as in ``plan_mix``.
    """
    sampled_df = (
        plan_mix(docs, config)
        .filter(col("taken") > 0)
        .groupBy("row_key")
        .agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    )
    remaining_words = explode(sequence("taken", lit(1).cast("long"), -col("size")))
    copies_df = join_decisions(docs, _row_key(), sampled_df).select(
        "row", "size", remaining_words.alias("left")
    )

    # Split on a zero-width match after each word to preserve the original whitespace.
    words = split("row.text", f"(?<={WORD_PATTERN[:-1]})(?={WHITESPACE_PATTERN[:-1]})")
    truncated_text = array_join(F.slice(words, 1, col("left").cast("int")), "")
    truncated_row = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("left") < col("size"), truncated_row).otherwise(col("row"))
    return copies_df.select(inline(array(output_row)))


def _source_column() -> Column:
    return col("source").cast("string")


def _row_key() -> Column:
    return row_key(text_or_empty(), _source_column())


def _cumulative_words_before(
    partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _with_source_weights(
    sources_df: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_name = col("source.name")
        weight_cases = [
            when(source_name.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_cycle = lit([float(weight) for weight in weights])
    numbered_df = with_row_number(settle(sources_df), "number", [], "source")
    return numbered_df.withColumn(
        "weight", weight_cycle[(col("number") - 1) % len(weights)]
    )


def _compute_source_targets(range_sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size and target: its weight times a common scale factor, up to its cap.

    Each iteration redistributes the excess from capped sources, until no new source hits its cap.
    """
    sources_df = range_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = settle(_with_source_weights(sources_df, config.weights))
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            target = least(cap, weight * scale)
            return sources_df.select("source", "source_size", target.alias("target"))
        scale = next_scale
