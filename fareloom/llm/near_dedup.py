"""Near-duplicate detection: an exact Jaccard self-join on word shingles via sharded T-occurrence search.

1. Documents with identical shingles are collapsed into one set, so exact duplicates are never paired.
2. A set must share at least T shingles with any match. Most sets share fewer than that with the
   entire rest of the corpus and are pruned.
3. The remaining candidates are partitioned into bounded-size shards, with similar sets mostly
   co-located. Besides its home shard, a set probes each lower-numbered shard in which its prefix
   (its rarest shingles) overlaps the prefix of a local set.
4. Each shard builds an inverted index of its local sets and answers queries with DivideSkip. It
   emits a spanning forest and link counts, never the matching pairs.
5. The forests are merged into connected components.

The number of links in a cluster of near duplicates is quadratic in its size. Its most similar
members form a clique, whose links are counted without a search; only the other members are still
compared with the whole cluster. Computing just the components is cheaper: each set first probes one
shard, and only sets outside the component formed there probe any further.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.functions import optimizer_barrier
from fareloom.llm.batches import (
    BatchColumns,
    Texts,
    to_binary_column,
    counts_to_offsets,
    flatten_list_column,
    is_first_occurrence,
    to_list_column,
    map_groups,
    map_text_batches,
    mix64,
    concat_ranges,
    segment_indices,
    segment_sums,
    hash_ngrams,
)
from fareloom.llm.cliques import find_cliques
from fareloom.llm.components import find_connected_components
from fareloom.llm.corpus import (
    broadcast_if_small,
    repartition_if_small,
    row_key,
    settle,
    text_or_empty,
    texts,
    join_decisions,
)
from fareloom.llm.divide_skip import InvertedIndex
from fareloom.llm.exchange import PassageEntries, Exchange
from fareloom.scale.lookup import join_lookup
from fareloom.sources.folders import temporary_folder

# Target number of shingles that a task indexes, and also that it receives from probing sets.
SHARD_SHINGLES = 100_000
# Approximate maximum number of shard IDs per row in the shingle-to-shards index.
LISTED_SHARDS = 4096

_PREFIX_CARRY_COLUMNS = ("set_id", "home", "load")


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and the minimum Jaccard similarity, in ``percent``, for a link.

    Words are ASCII-lowercased, and shingles are compared by a 64-bit hash.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def needed(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any match."""
        return ceil(size * self.percent / 100)

    def needed_with(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of these two sizes to match."""
        return ceil((size + other_size) * self.percent / (100 + self.percent))

    def shingles(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and the shingle count of each text."""
        words = Texts.of(batch["text"]).lowered().words()
        n_padding = self.words - 1
        # Pad each text so that one shorter than a shingle still yields a single shingle.
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], n_padding), 0)
        counts = np.maximum(words.counts() - n_padding, words.counts() > 0)
        starts = concat_ranges(
            words.bounds[:-1] + n_padding * np.arange(len(batch)), counts
        )
        return mix64(hash_ngrams(hashes, starts, self.words)), counts

    def sets(self, batch: pa.RecordBatch) -> BatchColumns:
        """Return the batch's columns plus each text's distinct shingles and their 128-bit digest."""
        shingles, counts = self.shingles(batch)
        is_first = is_first_occurrence(shingles, segment_indices(counts))
        shingles = shingles[is_first]
        sizes = segment_sums(is_first, counts_to_offsets(counts), np.int64)
        offsets = counts_to_offsets(sizes)
        digests = segment_sums(np.column_stack([shingles, mix64(shingles)]), offsets)
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "set_key": to_binary_column(digests, np.arange(len(batch) + 1)),
            "size": sizes,
            "shingles": to_list_column(shingles.view(np.int64), offsets),
        }

    def entries(self, batch: pa.RecordBatch) -> PassageEntries:
        """Return one entry per shingle, with the content hash of its text as the owner."""
        shingles, counts = self.shingles(batch)
        owners = np.repeat(batch["content"].to_numpy(), counts)
        return PassageEntries(shingles, shingles >> np.uint64(32), owners[:, None])

    def search(self, table: pa.Table) -> BatchColumns:
        """Return the union-find ``root`` and ``n_links`` of each set with a match in this task."""
        table = table.sort_by("visiting")
        set_ids, sizes, n_docs = (
            table[name].to_numpy() for name in ("set_id", "size", "n_docs")
        )
        n_local = len(table) - table["visiting"].to_numpy().sum()
        shingles, counts = flatten_list_column(table["shingles"])
        offsets = counts_to_offsets(counts)
        index = InvertedIndex(shingles[: offsets[n_local]], counts[:n_local])

        parents = np.arange(len(table))
        n_links = np.zeros(len(table), np.int64)
        for query in range(n_local if table["block"][0].as_py() else 0, len(table)):
            min_overlap = -(-sizes[query] * self.percent // 100)
            query_shingles = shingles[offsets[query] : offsets[query + 1]]
            matches, overlaps = index.search(
                query_shingles, min_overlap, min(query, n_local)
            )
            matches = matches[
                100 * overlaps
                >= self.percent * (sizes[query] + sizes[matches] - overlaps)
            ]
            if len(matches):
                n_links[query] += n_docs[matches].sum()
                n_links[matches] += n_docs[query]
                roots = _roots(parents, matches)
                parents[query] = parents[matches] = parents[roots] = roots.min()
        linked_indices = np.flatnonzero(n_links)
        roots = _roots(parents, linked_indices)
        return {
            "set_id": set_ids[linked_indices],
            "root": set_ids[roots],
            "n_links": n_links[linked_indices],
        }


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and ``row_key`` per
    row. ``component_id`` is the smallest ID in the component, nulls last, and ``kept`` flags that
    row and any exact duplicates of it. ``n_links`` counts the other rows that a row matches,
    including duplicates, and is omitted if ``count_links`` is false. Text shorter than a shingle
    yields one shingle, long text is not truncated, and null or blank text has no shingles and
    matches nothing. Extra columns are ignored, and empty input returns no rows.
    """
    rows = repartition_if_small(texts(docs)).withColumn("content", xxhash64("text"))
    doc_key = struct("doc_id", "content")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "content")
    with temporary_folder(docs.sparkSession) as folder:
        schema = "doc_id long, content long, set_key binary, size long"
        doc_sets_df = settle(map_text_batches(rows, similarity.sets, schema), folder)
        sets = doc_sets_df.filter(col("size") > 0).groupBy("set_key", "size")
        sets = sets.agg(F.min(sort_key).alias("leader"), count("*").alias("n_docs"))
        sets = settle(sets.withColumn("set_id", monotonically_increasing_id()), folder)

        candidates_df = _filter_candidate_sets(rows, sets, similarity, folder)
        sorted_sets_df = _sort_shingles_by_frequency(candidates_df, similarity, folder)
        shards = _sharded(sorted_sets_df, similarity, folder)
        linked_sets_df = shards.all_links() if count_links else shards.components()

        components_df = settle(_assign_components(sets, linked_sets_df, folder), folder)
        representative = coalesce("leader", sort_key)
        result_df = join_lookup(
            doc_sets_df, components_df, ["set_key"], "left", ["doc_id", "content"]
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
            (representative == sort_key).alias("kept"),
            doc_key.alias("row_key"),
        )
        return settle(result_df if count_links else result_df.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each component, preserving all its columns."""
    components_df = find_near_duplicates(docs, similarity, count_links=False)
    retained_keys_df = components_df.filter("kept").select("row_key").distinct()
    return join_decisions(docs, row_key(text_or_empty()), retained_keys_df).select(
        "row.*"
    )


def _roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        nodes = parent_nodes
    return nodes


def _sum_column(rows: DataFrame, amount: Column | str) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


def _filter_candidate_sets(
    rows: DataFrame, sets: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Return the sets that may have a match, with their shingles.

    The shared-shingle count is an upper bound, so there are no false negatives.
    """
    exchange = Exchange(
        similarity.entries,
        lambda records, counts: {"content": records[:, 0], "n_shared": counts},
        "content long, n_shared long",
        record_width=1,
        key_type=np.uint32,
        across_owners=True,
    )
    shared_counts_df = exchange.run(
        rows.drop("doc_id"), ["content"], _sum_column(sets, "size")
    )
    candidates_df = (
        sets.select(
            "set_id", "set_key", "size", "n_docs", "leader.doc_id", "leader.content"
        )
        .join(shared_counts_df, "content")
        .filter(col("n_shared") >= similarity.needed(col("size")))
    )
    candidates_df = settle(candidates_df.drop("n_shared"), folder)
    candidates_df = broadcast_if_small(candidates_df, candidates_df.count())
    # Include doc_id in the join key to avoid skew from heavily duplicated texts.
    join_key = struct("doc_id", "content").alias("row_key")
    representatives_df = rows.select(join_key, "content", "text").join(
        candidates_df.select(join_key), "row_key", "semi"
    )
    representatives_df = representatives_df.select("content", "text").distinct()
    schema = "content long, set_key binary, shingles array<long>"
    shingled_df = map_text_batches(representatives_df, similarity.sets, schema).join(
        candidates_df, ["content", "set_key"]
    )
    return settle(shingled_df.drop("doc_id", "content", "set_key"), folder)


def _sort_shingles_by_frequency(
    sets: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Drop shingles unique to one set and sort the rest by ascending global frequency.

    This enables prefix filtering: two matching sets share a shingle among their first ``n_prefix``.
    Their first common shingle must be followed by enough shingles to reach the required overlap.
    That overlap grows with the other set's size, so the prefix ends where even the smallest set
    containing a shingle is too large to match.
    """
    postings_df = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shingle_aggs = count("*").alias("count"), F.min("size").cast("int").alias(
        "smallest"
    )
    frequencies_df = settle(
        postings_df.groupBy("shingle").agg(*shingle_aggs).filter("count > 1"), folder
    )

    def prefix_length_at(entry: Column, position: Column) -> Column:
        size = col("size")
        n_remaining = F.size("entries") - position
        min_pair_overlap = similarity.needed_with(size, entry["smallest"])
        return when(
            n_remaining >= greatest(similarity.needed(size), min_pair_overlap),
            position + 1,
        )

    sorted_entries = sort_array(collect_list(struct("count", "shingle", "smallest")))
    sorted_sets_df = (
        join_lookup(
            postings_df.drop("size"), frequencies_df, ["shingle"], "inner", ["set_id"]
        )
        .groupBy("set_id")
        .agg(sorted_entries.alias("entries"))
        .join(sets.drop("shingles"), "set_id")
        .withColumn("shingles", col("entries.shingle"))
        .withColumn(
            "n_prefix",
            optimizer_barrier(array_max(transform("entries", prefix_length_at))),
        )
        .drop("entries")
    )
    return settle(sorted_sets_df.filter(col("n_prefix") > 0), folder)


def _sharded(sets: DataFrame, similarity: SimilarityConfig, folder: str) -> "_Shards":
    """Assign each set a home ``shard`` by its minimum shingle hash, salting oversized groups."""
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        parallelism, math.ceil(_sum_column(sets, F.size("shingles")) / SHARD_SHINGLES)
    )
    sets = sets.withColumns(
        {"family": array_min("shingles"), "load": F.size("shingles")}
    )
    skewed_keys_df = (
        sets.groupBy("family")
        .agg(_n_shards(F.sum("load")).alias("n_parts"), count("*").alias("family_size"))
        .filter(col("n_parts") > 1)
    )
    salt = pmod(xxhash64("set_id"), "n_parts")
    sharded_df = sets.join(
        broadcast_if_small(skewed_keys_df, n_shards), "family", "left"
    ).withColumn("shard", pmod(xxhash64("family", salt), lit(n_shards)))
    sharded_df = settle(sharded_df.drop("n_parts"), folder)
    return _Shards(sharded_df, math.ceil(n_shards / LISTED_SHARDS), similarity, folder)


def _n_shards(load: Column) -> Column:
    return ceil(load / SHARD_SHINGLES)


def _resolve_shard(salt: Column) -> Column:
    """Return ``shard`` if ``salt`` is null, else a negative shard ID for that clique partition."""
    clique_shard = xxhash64("shard", salt).bitwiseOR(-(2**63))
    return when(salt.isNull(), col("shard")).otherwise(clique_shard)


def _extract_prefixes(sets: DataFrame, *extra_cols: Column) -> DataFrame:
    prefix = explode(F.slice("shingles", 1, col("n_prefix").cast("int"))).alias(
        "shingle"
    )
    return sets.withColumnRenamed("shard", "home").select(
        *_PREFIX_CARRY_COLUMNS, *extra_cols, prefix
    )


@dataclass(frozen=True)
class _Shards:
    """Sharded shingle sets, searchable for either all links or just connected components.

    A shard with a negative ID holds members of one clique, which need not be compared with each
    other. Shards are bucketed into ``n_zones`` zones, and each row of the shingle-to-shards index
    lists the shards of only one zone.
    """

    sets: DataFrame
    n_zones: int
    similarity: SimilarityConfig
    folder: str

    def all_links(self) -> DataFrame:
        """Return the ``root`` and ``n_links`` of every linked set, counting each pair once."""
        if self.sets.filter(isnotnull("family_size")).isEmpty():
            links_df = self._search(self._visits_downwards(self.sets), at_home=True)
        else:
            links_df = self._links_with_cliques()
        degrees_df = links_df.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        return self._roots(links_df).join(degrees_df, "set_id")

    def components(self) -> DataFrame:
        """Return the ``root`` of every linked set, without searching for links within a component.

        Two matching sets that are still in different components after the first pass share a prefix
        shingle. At most one of them is in the component where that shingle is most frequent, so the
        other is sent as a probe in the second pass.
        """
        prefixes_df = _extract_prefixes(self.sets)
        spans_shards = col("lowest") < col("highest")
        shard_range_aggs = F.min("home").alias("lowest"), F.max("home").alias("highest")
        initial_probes_df = (
            self._joined(
                prefixes_df,
                prefixes_df.groupBy("shingle")
                .agg(*shard_range_aggs)
                .filter(spans_shards),
            )
            .groupBy(*_PREFIX_CARRY_COLUMNS)
            .agg(F.min("lowest").alias("shard"))
            .filter(col("shard") < col("home"))
        )
        roots_df = self._roots(self._search(initial_probes_df, at_home=True))

        labeled_sets_df = self.sets.join(roots_df, "set_id", "left")
        prefixes_df = _extract_prefixes(
            labeled_sets_df, coalesce("root", "set_id").alias("root")
        )
        cross_component_shingles_df = (
            prefixes_df.groupBy("shingle", "root")
            .agg(count("*").alias("n_sets"), *shard_range_aggs)
            .groupBy("shingle")
            .agg(
                max_by("root", "n_sets").alias("largest"),
                count("*").alias("n_components"),
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
            )
            .filter(spans_shards & (col("n_components") > 1))
            .select("shingle", "largest")
        )
        prefixes_df = settle(
            self._joined(prefixes_df, cross_component_shingles_df), self.folder
        )
        minority_prefixes_df = prefixes_df.filter(col("root") != col("largest"))
        new_links_df = self._search(
            self._visits(minority_prefixes_df, self._holders(prefixes_df)),
            at_home=False,
        )
        if not new_links_df.isEmpty():
            roots_df = self._roots(roots_df.unionByName(new_links_df.drop("n_links")))
        return roots_df.withColumn("n_links", lit(0))

    def _links_with_cliques(self) -> DataFrame:
        """Count links within cliques analytically and find all other links by search.

        During probe planning, each clique is a single shard numbered below all regular shards, so
        its members don't probe each other. It is then split into salted partitions, and its probes
        are replicated to every partition.
        """
        members_df = find_cliques(self.sets, self.similarity.percent, self.folder)
        clique_shard = -1 - col("root")
        n_parts = _n_shards(col("clique_load")).alias("n_parts")
        assignments_df = members_df.select(
            "set_id", clique_shard.alias("clique"), n_parts
        )
        sets = self.sets.join(assignments_df, "set_id", "left")
        sets = settle(
            sets.withColumn("shard", coalesce("clique", "shard")), self.folder
        )

        cliques_df = settle(
            members_df.select(clique_shard.alias("shard"), n_parts).distinct(),
            self.folder,
        )
        probes_df = settle(
            self._visits_downwards(sets).select("set_id", "shard", "load"), self.folder
        )
        probes_df = (
            join_lookup(probes_df, cliques_df, ["shard"], "left", ["set_id"])
            .withColumn("part", explode_outer(sequence(lit(0), col("n_parts") - 1)))
            .withColumn("shard", _resolve_shard(col("part")))
        )
        salted_sets_df = sets.withColumn(
            "shard", _resolve_shard(pmod(xxhash64("set_id"), "n_parts"))
        )
        links_df = replace(self, sets=salted_sets_df)._search(probes_df, at_home=True)
        return links_df.unionByName(
            members_df.filter(col("n_links") > 0).drop("clique_load")
        )

    def _visits_downwards(self, sets: DataFrame) -> DataFrame:
        """Return, for each set, the shards numbered below its home shard that may contain a match."""
        prefixes_df = _extract_prefixes(sets)
        may_span_shards = (F.size("shards") > 1) | lit(self.n_zones > 1)
        probes_df = self._visits(
            prefixes_df, self._holders(prefixes_df).filter(may_span_shards)
        )
        return probes_df.filter(col("shard") < col("home"))

    def _holders(self, prefixes_df: DataFrame) -> DataFrame:
        """Build an index of the ``shards`` that contain each prefix shingle, per ``zone``."""
        zone = pmod("home", lit(self.n_zones)).alias("zone")
        return prefixes_df.groupBy("shingle", zone).agg(
            collect_set("home").alias("shards")
        )

    def _joined(self, prefixes_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        lookup_df = settle(lookup_df, self.folder)
        return join_lookup(prefixes_df, lookup_df, ["shingle"], "inner", ["set_id"])

    def _visits(self, prefixes_df: DataFrame, shard_index_df: DataFrame) -> DataFrame:
        """Return, for each set, the other shards that contain any of the given prefix shingles."""
        return (
            self._joined(
                prefixes_df, shard_index_df.withColumn("shards", sort_array("shards"))
            )
            .groupBy(*_PREFIX_CARRY_COLUMNS, "zone")
            .agg(array_distinct(flatten(collect_set("shards"))).alias("shards"))
            .withColumn("shard", explode("shards"))
            .filter(col("shard") != col("home"))
        )

    def _search(self, probes_df: DataFrame, at_home: bool) -> DataFrame:
        """Run each shard's probes in blocks and, if ``at_home``, also self-join its local sets.

        Local sets are replicated to every block of their shard, and also act as queries in block 0.
        """
        probes_df = settle(probes_df.select("set_id", "shard", "load"), self.folder)
        block_counts_df = probes_df.groupBy("shard").agg(
            _n_shards(F.sum("load")).alias("n_blocks")
        )
        block_counts_df = broadcast_if_small(block_counts_df, block_counts_df.count())
        first_block = when(lit(at_home) & (col("shard") >= 0), 0).otherwise(1)
        block_ids = sequence(
            first_block, coalesce("n_blocks", lit(1)) + first_block - 1
        )
        local_sets_df = (
            self.sets.join(block_counts_df, "shard", "left")
            .filter((first_block == 0) | isnotnull("n_blocks"))
            .withColumns({"block": explode(block_ids), "visiting": lit(False)})
        )
        probe_block = pmod(xxhash64("set_id", "shard"), "n_blocks") + first_block
        probe_sets_df = (
            probes_df.join(block_counts_df, "shard")
            .join(self.sets.drop("shard", "load"), "set_id")
            .withColumns({"block": probe_block, "visiting": lit(True)})
        )
        search_input_df = local_sets_df.unionByName(probe_sets_df)
        schema = "set_id long, root long, n_links long"
        links_df = map_groups(
            search_input_df, ["shard", "block"], self.similarity.search, schema
        )
        return settle(links_df, self.folder)

    def _roots(self, links_df: DataFrame) -> DataFrame:
        return find_connected_components(
            links_df.select("set_id", "root"), self.folder
        ).toDF("set_id", "root")


def _assign_components(
    sets: DataFrame, linked_sets_df: DataFrame, folder: str
) -> DataFrame:
    """Return the component representative (``leader``) and ``n_links`` of each set with linked rows."""
    duplicate_sets_df = (
        sets.join(linked_sets_df, "set_id", "left")
        .filter(isnotnull("root") | (col("n_docs") > 1))
        .withColumn("root", coalesce("root", "set_id"))
    )
    duplicate_sets_df = settle(duplicate_sets_df, folder)
    representatives_df = settle(
        duplicate_sets_df.groupBy("root").agg(F.min("leader").alias("leader")), folder
    )
    return join_lookup(
        duplicate_sets_df.drop("leader"),
        representatives_df,
        ["root"],
        "inner",
        ["set_id"],
    ).select(
        "set_key",
        "leader",
        (zeroifnull("n_links") + col("n_docs") - 1).alias("n_links"),
    )
