"""Find cliques of provably similar shingle sets, so their links are counted without pairwise search.

A large family's *core* is the shingles present in most of its sets. Two sets containing ``a`` and
``b`` of a core's ``n`` shingles overlap in at least ``a + b - n``. If each set contributes its half
of the overlap required by the similarity threshold, every pair is linked. This bound holds for any
core, so a poorly chosen one only leaves more sets for the similarity search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    shiftright,
    size,
    struct,
)

from fareloom.llm.corpus import settle
from fareloom.scale.lookup import join_lookup


def find_cliques(
    shingle_sets: DataFrame, threshold_percent: int, folder: str
) -> DataFrame:
    """Return each clique member with its clique's ``root`` and ``clique_load``, and its ``n_links``.

    ``shingle_sets`` has ``set_id``, ``size``, ``n_docs``, ``shingles``, ``load`` (the shingle count),
    ``family`` and, for large families only, ``family_size``. The root is the clique's smallest
    ``set_id``, and ``n_links`` counts the documents in its other sets. Cliques are disjoint.
    """
    core_shingles = settle(_find_core_shingles(shingle_sets), folder)
    # A core is less than twice the size of its family's average set.
    cores = settle(
        core_shingles.groupBy("core").agg(collect_list("shingle").alias("held")), folder
    )
    # A close member consists mostly of core shingles, so its middle shingle picks the candidate core.
    probes = shingle_sets.withColumn(
        "shingle", get("shingles", shiftright(size("shingles"), 1))
    )
    candidates = join_lookup(probes, core_shingles, ["shingle"], "inner", ["set_id"])
    overlap_lower_bound = 2 * size(array_intersect("shingles", "held")).cast(
        "long"
    ) - size("held")
    members = (
        join_lookup(candidates, cores, ["core"], "inner", ["set_id"])
        .filter(
            (100 + threshold_percent) * overlap_lower_bound
            >= 2 * threshold_percent * col("size")
        )
        .select("set_id", "n_docs", "load", "core")
    )
    members = settle(members, folder)
    cliques = members.groupBy("core").agg(
        F.min("set_id").alias("root"),
        F.sum("load").alias("clique_load"),
        F.sum("n_docs").alias("clique_docs"),
    )
    members = join_lookup(
        members, settle(cliques, folder), ["core"], "inner", ["set_id"]
    )
    n_links = (col("clique_docs") - col("n_docs")).alias("n_links")
    return settle(members.select("set_id", "root", "clique_load", n_links), folder)


def _find_core_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each ``shingle`` present in most sets of a large family, with its assigned ``core``.

    A shingle is assigned only to the family in which it is most frequent. Variants of the same text
    therefore share a core, and a passage common to many families does not cause join fan-out.
    """
    return (
        shingle_sets.filter(isnotnull("family_size"))
        .select("family", "family_size", explode("shingles").alias("shingle"))
        .groupBy("family", "family_size", "shingle")
        .count()
        .filter(2 * col("count") > col("family_size"))
        .groupBy("shingle")
        .agg(F.max(struct("count", "family"))["family"].alias("core"))
    )
