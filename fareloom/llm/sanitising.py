"""Information-theoretic sanitisation: redact PII and the terms that would disclose it.

Protected entities are the addresses and numbers matched by the PII detectors, plus any words the
caller specifies. An entity's information content is ``-log2 p(entity)``, and a term's disclosure is
their pointwise mutual information, ``log2 p(entity | term) / p(entity)``, estimated from the corpus
(Sánchez and Batet, 2016). A term that discloses nearly all of an entity's information is redacted
everywhere, even where the entity is absent. However, most entities occur only once, as may an
adjacent term such as a name. These companion terms are also redacted, but only in texts where they
occur close to the entity. Redacted text is replaced by a placeholder for its kind, or removed if
the placeholder itself would disclose too much.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from fareloom.llm.batches import (
    BatchColumns,
    Texts,
    WordSpans,
    counts_to_offsets,
    span_coverage_mask,
    flatten_list_column,
    is_digit,
    is_first_occurrence,
    to_list_column,
    map_text_batches,
    mix64,
    concat_ranges,
    segment_indices,
    segment_sums,
    hash_spans,
)
from fareloom.llm.corpus import repartition_if_small, settle, texts
from fareloom.llm.personal_data import PII_DETECTORS, strip_separators
from fareloom.llm.terms import split_script_runs, tokenize_terms
from fareloom.scale.lookup import join_lookup
from fareloom.sources.folders import temporary_folder

# Span kinds in output order: PII patterns, protected words, then disclosing terms.
KINDS = (*PII_DETECTORS, "protected", "term")
# Size of the bitmap prefilter that lets most terms skip the exact lookup.
SCREEN_BITS = 2**24
COUNTING_BYTES = 4 * 2**20

_PROTECTED = KINDS.index("protected")
_TERM = KINDS.index("term")
_PAIR_KEY = ("kind", "entity", "term")
_NUMERIC_KINDS = (KINDS.index("card"), KINDS.index("phone"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected words and redaction thresholds.

    A term is redacted if it discloses at least the fraction ``max_disclosure`` of an entity's
    information content. The co-occurrence window is ``reach`` terms on each side of the entity. To
    be redacted everywhere, a term must co-occur with the entity in at least ``min_contexts``
    distinct contexts; duplicates of a passage count as one context.

    A term with fewer contexts is a companion if the entity never occurs without it, it is within
    ``companion_reach`` terms (0 disables companions) and it discloses at least ``companion_bits``.
    """

    protected_words: Collection[str] = ()
    max_disclosure: float = 0.95
    reach: int = 10
    min_contexts: int = 3
    companion_reach: int = 3
    companion_bits: float = 7


class DisclosureTerms(NamedTuple):
    """Terms and kinds that disclose protected entities.

    ``revealing`` holds each ``term`` to redact everywhere, with the ``kind`` it discloses.
    ``companions`` holds terms to redact only in the text whose hash is ``content``.
    ``telling_kinds`` holds the kinds so dominated by one entity that their placeholder discloses it.
    """

    revealing: DataFrame
    companions: DataFrame
    telling_kinds: set[int]


class Spans(NamedTuple):
    """Text spans in a batch, as parallel arrays of row index, kind and batch-level byte offsets."""

    rows: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact each row, returning ``doc_id``, ``spans`` and ``sanitised_text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted in
    ``KINDS`` order, then by start. Overlapping spans use the placeholder of the earliest one, with
    ties going to the longest. Null texts are treated as empty, and long texts are not truncated.
    Rows with null or duplicate ids are processed normally, and other columns are ignored. Empty
    input returns no rows. Terms and protected words are tokenized and compared as described in the
    ``terms`` module.
    """
    rows = repartition_if_small(texts(docs)).withColumn("content", xxhash64("text"))
    with temporary_folder(docs.sparkSession) as folder:
        disclosing_terms, companions, disclosing_kinds = compute_disclosure_terms(
            rows, policy, folder
        )
        screen = _build_bitmap_filter(disclosing_terms)

        def filter_texts(suspect: bool) -> DataFrame:
            filter_batch = partial(_filter_by_candidate_status, policy, screen, suspect)
            return map_text_batches(
                rows, filter_batch, "doc_id long, text string, content long"
            )

        # Join only the texts that may need redaction, so the rest are never shuffled.
        candidates = filter_texts(suspect=True).withColumn(
            "row", monotonically_increasing_id()
        )
        candidates = settle(candidates)
        terms_by_text = settle(
            _collect_redaction_terms(
                candidates, screen, disclosing_terms, companions, folder
            )
        )
    candidates_with_terms = join_lookup(
        candidates, terms_by_text, ["content"], "left", ["row"]
    )
    labels = [
        b"" if i in disclosing_kinds else f"[{kind}]".encode()
        for i, kind in enumerate(KINDS)
    ]
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    schema = f"doc_id long, spans {spans_type}, sanitised_text string"
    clean_docs = filter_texts(suspect=False).select(
        "doc_id", array().cast(spans_type), "text"
    )
    return map_text_batches(
        candidates_with_terms, partial(_redact_batch, policy, labels), schema
    ).union(clean_docs)


def compute_disclosure_terms(
    rows: DataFrame, policy: SanitisationPolicy, folder: str
) -> DisclosureTerms:
    """Find the terms and kinds that disclose entities, using corpus-wide co-occurrence counts.

    ``rows`` must have a ``text`` column and its hash in ``content``.
    """
    rows, n_docs = rows.select("text", "content"), rows.count()
    information_content = log2(n_docs / col("n_entity"))

    def discloses(conditional_prob: Column, min_bits: float = 0) -> Column:
        threshold = greatest(policy.max_disclosure * information_content, lit(min_bits))
        return (information_content > 0) & (
            information_content + log2(conditional_prob) >= threshold
        )

    schema = "kind int, entity long, term long, context long, close_in long"
    cooccurrences = settle(
        map_text_batches(rows, partial(_extract_cooccurrences, policy), schema), folder
    )
    has_min_contexts = col("n_contexts") >= policy.min_contexts
    pair_counts = (
        cooccurrences.groupBy(*_PAIR_KEY, "context")
        .agg(count("*").alias("n"), count("close_in").alias("n_close"))
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("n").alias("n_together"),
            F.sum("n_close").alias("n_close"),
            count("*").alias("n_contexts"),
        )
        .filter(isnull("term") | has_min_contexts | (col("n_close") > 0))
    )
    pair_counts = settle(pair_counts, folder)
    entity_counts = pair_counts.filter(isnull("term"))
    entity_counts = entity_counts.select(
        "kind", "entity", col("n_together").alias("n_entity")
    )
    term_counts = map_text_batches(
        rows.select("text"), _count_terms, "term long, n_term long", COUNTING_BYTES
    )
    term_counts = term_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))
    term_counts = settle(term_counts.filter(col("n_term") > 1), folder)

    pairs = pair_counts.filter(isnotnull("term"))
    pairs = join_lookup(pairs, entity_counts, ["kind", "entity"], "inner", ["term"])
    pairs = join_lookup(pairs, term_counts, ["term"], "left", ["entity"]).fillna(
        {"n_term": 1}
    )
    n_term_only = col("n_term") - col("n_together")
    # Use try_divide: Spark infers variants of this expression from equality filters, and their
    # divisor may be zero.
    p_entity_given_term = try_divide("n_contexts", col("n_contexts") + n_term_only)
    pairs = settle(pairs.filter(discloses(p_entity_given_term)), folder)
    disclosing_terms = (
        pairs.filter(has_min_contexts).groupBy("term").agg(F.min("kind").alias("kind"))
    )

    always_cooccurs = col("n_together") == col("n_entity")
    companion_pairs = pairs.filter(
        ~has_min_contexts
        & always_cooccurs
        & discloses(p_entity_given_term, policy.companion_bits)
    )
    close_pairs = cooccurrences.select(
        *_PAIR_KEY, col("close_in").alias("content")
    ).dropna(subset="content")
    close_pairs = settle(close_pairs.distinct(), folder)
    companions = join_lookup(
        close_pairs, companion_pairs.select(*_PAIR_KEY), _PAIR_KEY, "semi", ["content"]
    )

    kind_counts = entity_counts.groupBy("kind").agg(
        F.max("n_entity").alias("n_entity"), F.sum("n_entity").alias("n_kind")
    )
    disclosing_kinds = kind_counts.filter(
        discloses(col("n_entity") / col("n_kind"))
    ).collect()
    return DisclosureTerms(
        settle(disclosing_terms, folder),
        companions.drop("entity"),
        {row.kind for row in disclosing_kinds},
    )


def _count_terms(batch: pa.RecordBatch) -> BatchColumns:
    """Return the document frequency of each term in the batch."""
    terms = tokenize_terms(Texts.of(batch["text"]))
    hashes = terms.hashes()
    distinct_per_doc = hashes[
        is_first_occurrence(hashes, segment_indices(terms.counts()))
    ]
    doc_frequencies = pa.array(distinct_per_doc.view(np.int64)).value_counts()
    return {
        "term": doc_frequencies.field("values"),
        "n_term": doc_frequencies.field("counts"),
    }


def _find_term_occurrences(
    batch: Texts, hashes: np.ndarray, kind: int, counts: np.ndarray | None = None
) -> tuple[Spans, np.ndarray]:
    """Return the spans of terms matching ``hashes``, and each match's index into ``hashes``.

    If ``counts`` is given, ``hashes`` is a flattened list per text, and each list is matched only
    against its own text.
    """
    if not len(hashes):
        return Spans(*np.zeros((4, 0), np.int64)), np.zeros(0, np.int64)
    terms = tokenize_terms(batch)
    term_keys = terms.hashes()
    target_keys = hashes.view(np.uint64)
    if counts is not None:
        term_keys = term_keys + mix64(segment_indices(terms.counts()).view(np.uint64))
        target_keys = target_keys + mix64(segment_indices(counts).view(np.uint64))
    target_indices = pc.index_in(term_keys, pa.array(target_keys))
    match_indices = np.flatnonzero(target_indices.is_valid())
    rows = np.searchsorted(terms.bounds, match_indices, side="right") - 1
    spans = Spans(
        rows,
        np.full(len(match_indices), kind),
        terms.starts[match_indices],
        terms.ends[match_indices],
    )
    return spans, target_indices.drop_null().to_numpy()


def _find_entities(batch: Texts, policy: SanitisationPolicy) -> Spans:
    """Return the spans of PII matches and protected words."""
    digit_or_at_offsets = np.flatnonzero(
        is_digit(batch.data) | (batch.data == ord("@"))
    )
    matches = []
    for row in np.flatnonzero(
        np.diff(np.searchsorted(digit_or_at_offsets, batch.bounds))
    ).tolist():
        text_start, text_end = batch.bounds[row : row + 2].tolist()
        text = batch.data[text_start:text_end].tobytes()
        for kind, detector in enumerate(PII_DETECTORS.values()):
            matches += [
                (row, kind, text_start + start, text_start + end)
                for start, end in detector(text)
            ]
    spaced_words, unspaced_words = split_script_runs(
        Texts.of(pa.array(list(policy.protected_words), pa.string()))
    )
    matches += _find_protected_in_unspaced_runs(batch, unspaced_words)
    matches = np.array(matches, np.int64).reshape(-1, 4).T
    return Spans(
        *np.hstack(
            [
                matches,
                _find_term_occurrences(batch, spaced_words.hashes(), _PROTECTED)[0],
            ]
        )
    )


def _find_protected_in_unspaced_runs(
    batch: Texts, protected_words: WordSpans
) -> list[tuple[int, int, int, int]]:
    """Find protected words by substring match, for scripts written without word delimiters."""
    words = {
        protected_words.data[start:end].tobytes()
        for start, end in zip(protected_words.starts, protected_words.ends)
    }
    if not words:
        return []
    pattern = re.compile(b"|".join(sorted(words, key=len, reverse=True)))
    data = batch.data.tobytes()
    text_offsets = batch.bounds.tolist()
    return [
        (row, _PROTECTED, *match.span())
        for row, text_range in enumerate(zip(text_offsets, text_offsets[1:]))
        for match in pattern.finditer(data, *text_range)
    ]


def _hash_entities(batch: Texts, spans: Spans) -> np.ndarray:
    """Hash each entity, ignoring case and the separators in card and phone numbers."""
    raw_values = [
        batch.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]
    normalised = [
        (
            strip_separators(value)
            if kind in _NUMERIC_KINDS
            else value.decode().casefold().encode()
        )
        for kind, value in zip(spans.kinds, raw_values)
    ]
    data, bounds = Texts.of(pa.array(normalised, pa.binary()))
    return hash_spans(data, bounds[:-1], bounds[1:])


def _extract_cooccurrences(
    policy: SanitisationPolicy, batch: pa.RecordBatch
) -> BatchColumns:
    """Emit, per document, a row for each entity and nearby term, plus a null-term row per entity.

    ``close_in`` is the text's hash if the term is within ``companion_reach``, and null otherwise.
    """
    content_hashes = batch["content"].to_numpy()
    batch = Texts.of(batch["text"])
    spans = _find_entities(batch, policy)
    terms = tokenize_terms(batch)
    entity_hashes = _hash_entities(batch, spans)
    overlaps_entity = span_coverage_mask(
        np.searchsorted(terms.ends, spans.starts, side="right"),
        np.searchsorted(terms.starts, spans.ends),
        len(terms.starts),
    )
    starts = terms.starts[~overlaps_entity]
    ends = terms.ends[~overlaps_entity]
    entity_positions = np.searchsorted(starts, spans.starts)
    bounds = np.searchsorted(starts, batch.bounds)
    window_starts = np.maximum(entity_positions - policy.reach, bounds[spans.rows])
    window_sizes = (
        np.minimum(entity_positions + policy.reach, bounds[spans.rows + 1])
        - window_starts
    )
    term_indices = concat_ranges(window_starts, window_sizes)
    span_indices = segment_indices(window_sizes)
    term_hashes = hash_spans(terms.data, starts[term_indices], ends[term_indices])
    context_hashes = segment_sums(term_hashes, counts_to_offsets(window_sizes))

    is_far = (
        np.abs(term_indices - entity_positions[span_indices] + 0.5)
        > policy.companion_reach
    )
    pair_indices = np.argsort(is_far, kind="stable")
    pair_indices = pair_indices[
        is_first_occurrence(
            term_hashes[pair_indices]
            + mix64(entity_hashes[span_indices[pair_indices]]),
            spans.rows[span_indices[pair_indices]],
        )
    ]
    distinct_entities = np.flatnonzero(
        is_first_occurrence(entity_hashes + spans.kinds.view(np.uint64), spans.rows)
    )
    span_indices = span_indices[pair_indices]
    nulls = pa.nulls(len(distinct_entities), pa.int64())
    output_indices = np.append(span_indices, distinct_entities)
    close_in = pa.array(
        content_hashes[spans.rows[span_indices]], mask=is_far[pair_indices]
    )
    return {
        "kind": spans.kinds[output_indices],
        "entity": entity_hashes[output_indices].view(np.int64),
        "term": pa.concat_arrays(
            [pa.array(term_hashes[pair_indices].view(np.int64)), nulls]
        ),
        "context": pa.concat_arrays(
            [pa.array(context_hashes[span_indices].view(np.int64)), nulls]
        ),
        "close_in": pa.concat_arrays([close_in, nulls]),
    }


def _build_bitmap_filter(disclosing_terms: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap filter of the terms: few false positives, no false negatives."""
    bit_index = pmod("term", lit(SCREEN_BITS))
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap_words = disclosing_terms.groupBy(shiftright(bit_index, 6).alias("at")).agg(
        bit_or(mask).alias("bits")
    )
    bitmap_words = bitmap_words.toArrow()
    bitmap = np.zeros(SCREEN_BITS // 64, np.int64)
    bitmap[bitmap_words["at"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return disclosing_terms.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bitmap_filter(
    screen: Broadcast, batch: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of the terms that pass the bitmap filter."""
    terms = tokenize_terms(batch)
    hashes = terms.hashes().view(np.int64)
    bit_indices = hashes % (64 * len(screen.value))
    hits = np.flatnonzero(screen.value[bit_indices >> 6] >> (bit_indices & 63) & 1)
    return np.searchsorted(terms.bounds, hits, side="right") - 1, hashes[hits]


def _filter_by_candidate_status(
    policy: SanitisationPolicy, screen: Broadcast, suspect: bool, batch: pa.RecordBatch
) -> BatchColumns:
    """Return rows with an entity or a bitmap filter hit if ``suspect``, otherwise all other rows."""
    batch_texts = Texts.of(batch["text"])
    is_candidate = np.zeros(len(batch), bool)
    is_candidate[_find_entities(batch_texts, policy).rows] = True
    if screen.value.any():
        is_candidate[_probe_bitmap_filter(screen, batch_texts)[0]] = True
    return dict(zip(batch.column_names, batch.filter(is_candidate == suspect).columns))


def _collect_redaction_terms(
    rows: DataFrame,
    screen: Broadcast,
    disclosing_terms: DataFrame,
    companions: DataFrame,
    folder: str,
) -> DataFrame:
    """Return the ``terms`` to redact and their ``kinds`` for each text that has any, keyed by hash."""

    def probe_batch(batch: pa.RecordBatch) -> BatchColumns:
        row_indices, hashes = _probe_bitmap_filter(screen, Texts.of(batch["text"]))
        return {"content": batch["content"].take(row_indices), "term": hashes}

    candidate_terms = settle(
        map_text_batches(rows, probe_batch, "content long, term long").distinct(),
        folder,
    )
    return (
        join_lookup(candidate_terms, disclosing_terms, ["term"], "inner", ["content"])
        .unionByName(companions)
        .groupBy("content")
        .agg(sort_array(collect_set(struct("term", "kind"))).alias("found"))
        .select(
            "content",
            col("found.term").alias("terms"),
            col("found.kind").alias("kinds"),
        )
    )


def _redact_batch(
    policy: SanitisationPolicy, labels: list[bytes], batch: pa.RecordBatch
) -> BatchColumns:
    batch_texts = Texts.of(batch["text"])
    entity_spans = _find_entities(batch_texts, policy)
    hashes, counts = flatten_list_column(batch["terms"])
    term_spans, hash_indices = _find_term_occurrences(
        batch_texts, hashes, _TERM, counts
    )
    spans = Spans(*np.hstack([entity_spans, term_spans]))
    label_kinds = np.append(
        entity_spans.kinds, flatten_list_column(batch["kinds"])[0][hash_indices]
    )

    order = np.lexsort((spans.starts, spans.kinds, spans.rows))
    continuation_offsets = np.flatnonzero(batch_texts.data >> 6 == 2)
    starts, ends, text_starts = (
        offsets[order] - np.searchsorted(continuation_offsets, offsets[order])
        for offsets in (spans.starts, spans.ends, batch_texts.bounds[spans.rows])
    )
    fields = [
        pa.array(KINDS).take(spans.kinds[order]),
        starts - text_starts,
        ends - text_starts,
    ]
    span_bounds = counts_to_offsets(np.bincount(spans.rows, minlength=len(batch)))
    return {
        "doc_id": batch["doc_id"],
        "spans": to_list_column(
            pa.StructArray.from_arrays(fields, ["kind", "start", "end"]), span_bounds
        ),
        "sanitised_text": _replace_spans(
            batch_texts, spans, [labels[kind] for kind in label_kinds], span_bounds
        ),
    }


def _replace_spans(
    batch: Texts, spans: Spans, labels: list[bytes], span_bounds: np.ndarray
) -> pa.Array:
    """Return the texts with each group of overlapping spans replaced by a single label."""
    data = batch.data.tobytes()
    order = np.lexsort((-spans.ends, spans.starts)).tolist()
    starts = spans.starts.tolist()
    ends = spans.ends.tolist()
    text_offsets = batch.bounds.tolist()
    redacted_texts = []
    for row, (pos, text_end) in enumerate(zip(text_offsets, text_offsets[1:])):
        parts = []
        for span_index in order[span_bounds[row] : span_bounds[row + 1]]:
            if starts[span_index] >= pos:
                parts += [data[pos : starts[span_index]], labels[span_index]]
            pos = max(pos, ends[span_index])
        redacted_texts.append(b"".join([*parts, data[pos:text_end]]))
    return pa.array(redacted_texts, pa.binary()).view(pa.string())
