"""Tests for PII detection against reference regexes, and for redacting terms that disclose PII.

All names, addresses and numbers in these tests are fictitious.
"""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from fareloom.llm import personal_data, plans, sanitising, terms
from fareloom.llm.batches import Texts
from fareloom.llm.sanitising import SanitisationPolicy
from tests.builders import values
from tests.llm.corpora import (
    sort_rows,
    make_documents,
    make_edge_case_rows,
    random_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(char) for char in reversed(re.findall("[0-9]", candidate))]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def find_pii_spans(text):
    detectors = personal_data.PII_DETECTORS.items()
    return [
        (kind, *span) for kind, detect in detectors for span in detect(text.encode())
    ]


def test_linear_time_detectors_match_reference_regexes():
    fragments = [
        *"@.+- (a_",
        "b.c",
        "0",
        "1.",
        "25.",
        "256",
        "007.",
        "4111",
        "1111 ",
        "+1",
        "x@y.z",
    ]
    rng, seen_kinds = Random(0), set()
    for _ in range(6000):
        text = "".join(rng.choices(rng.sample(fragments, 6), k=20))
        assert find_pii_spans(text) == reference_pii_spans(text), text
        seen_kinds |= {span[0] for span in reference_pii_spans(text)}
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "+1(", "1 "])
def test_long_repetitive_input_avoids_catastrophic_backtracking(unit):
    assert find_pii_spans(unit * 500_000) == []


def test_sample_corpus_matches_reference_regexes(
    spark, sample_folder, sample_documents
):
    result_pdf = (
        plans.personal_spans(spark, sample_folder).toPandas().merge(sample_documents)
    )
    for row in result_pdf.itertuples():
        spans = reference_pii_spans(row.text)
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == sha256(serialised.encode()).hexdigest()
        assert row.spans.startswith(serialised) and bool(row.spans) == bool(spans)
        assert list(row[2:6]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]


@pytest.mark.usefixtures("either_way")
def test_term_disclosing_email_is_redacted_in_all_documents(docs):
    texts = ["É 𝔸 ask QUILLON, the clerk", "ask Harrow and the clerk"]
    texts += [f"{random_text(n, 4)} the clerk Quillon q@example.org" for n in range(12)]
    texts += [f"{random_text(n, 4)} the clerk u{n}@example.org" for n in range(50, 200)]
    texts += ["Harrow h@example.org"] * 30
    result = (
        sanitising.sanitise(docs(make_documents(texts))).orderBy("doc_id").collect()
    )
    assert [tuple(span) for span in result[0].spans] == [("term", 8, 15)]
    assert [result[n].sanitised_text for n in (0, 1, 2, -1)] == [
        "É 𝔸 ask [email], the clerk",
        texts[1],
        f"{random_text(0, 4)} the clerk [email] [email]",
        "Harrow [email]",
    ]


@pytest.mark.parametrize("reach", [3, 0])
def test_name_seen_once_near_email_is_redacted_only_in_that_document(docs, reach):
    texts = [
        "Farflung and then please write to Zorvath Quillon at zq@example.org today, says Quillon",
        "please write to Zorvath today",
        "write to us at us@example.org today",
    ]
    texts += [
        f"and then please write to us at {random_text(n, 2)} today, says"
        for n in range(600)
    ]
    policy = SanitisationPolicy(max_disclosure=0.85, companion_reach=reach)
    input_df = docs(
        make_documents(texts)
        + make_documents(["a@example.org", "b@example.org"], doc_id=None)
    )
    text_by_id = dict(
        values(
            sanitising.sanitise(input_df.coalesce(1), policy),
            "doc_id",
            "sanitised_text",
        )
    )
    names = ("[email] [email]", "[email]") if reach else ("Zorvath Quillon", "Quillon")
    assert [text_by_id[n] for n in range(len(texts))] == [
        f"Farflung and then please write to {names[0]} at [email] today, says {names[1]}",
        texts[1],
        "write to us at [email] today",
        *texts[3:],
    ]


def test_adjacent_terms_are_kept_when_email_has_differing_contexts(docs):
    texts = ["Zorvath zq@example.org", "Quillon zq@example.org"]
    texts += [f"u{n}@example.org" for n in range(300)]
    result_df = sanitising.sanitise(docs(make_documents(texts))).where("doc_id < 2")
    assert values(result_df, "sanitised_text") == ["Quillon [email]", "Zorvath [email]"]


def test_span_is_removed_when_placeholder_would_disclose_it(docs):
    texts = [f"{random_text(n, 3)} has Glimpox takes fizzol" for n in range(5)]
    texts += [f"{random_text(n, 3)} has tea takes sugar" for n in range(5, 60)]
    result_df = sanitising.sanitise(
        docs(make_documents(texts)), SanitisationPolicy(protected_words=["glimpox"])
    )
    text_by_id = dict(values(result_df, "doc_id", "sanitised_text"))
    assert (text_by_id[0], text_by_id[5]) == (
        f"{random_text(0, 3)} has  takes ",
        texts[5],
    )


def test_overlapping_spans_are_merged_and_edge_case_rows_are_unchanged(docs):
    rows = (
        make_documents(["at +10.20.30.40 or 1.2.3.4, +1 (555) 010-0000"])
        + make_edge_case_rows()
    )
    expected = [(row["doc_id"], row["text"] or "") for row in make_edge_case_rows()]
    actual = values(sanitising.sanitise(docs(rows)), "doc_id", "sanitised_text")
    assert actual == sort_rows([(0, "at [phone] or [ip], [phone]"), *expected])


def test_tokenizer_splits_on_punctuation_and_uses_bigrams_for_unspaced_scripts():
    texts = [
        "“Žofie”’s\xa0café—ΟΔΟΣ…x²",
        "a王小明b。的 ไทย",
        "",
        "STRAẞE e\u0301😀𝔸",
        "语",
    ]
    # The last three values are intentionally invalid UTF-8.
    encoded = [
        *(text.encode() for text in texts),
        b"a\xffb\xe8c\xc3",
        b"\xa9d",
        b"\xe8\xc3\xa9",
    ]
    result = terms.tokenize_terms(Texts.of(pa.array(encoded)))
    decoded_terms = [
        result.data[start:end].tobytes().decode()
        for start, end in zip(result.starts, result.ends)
    ]
    assert [
        " ".join(decoded_terms[start:end])
        for start, end in zip(result.bounds, result.bounds[1:])
    ] == [
        *(
            "žofie s café οδοσ x²",
            "a 王小 小明 b 的 ไท ทย",
            "",
            "straẞe e\u0301 𝔸",
            "语",
        ),
        *("a b c", "d", "é"),
    ]


@pytest.mark.parametrize("is_named", [False, True])
def test_name_is_redacted_regardless_of_punctuation_or_case(docs, is_named):
    templates = [
        "ask “{}” now",
        "ask {}’s clerk",
        "ask\xa0{}\xa0now",
        "«{}»—now",
        "请问{}先生",
    ]
    texts = [
        template.format(name)
        for name in ("Želinka", "žELINKA")
        for template in templates
    ]
    texts += [f"{random_text(n, 4)} u{n}@example.org Harrow" for n in range(100, 900)]
    texts += [
        f"{random_text(n, 4)} Želinka z@example.org"
        for n in range(0 if is_named else 100)
    ]
    policy = SanitisationPolicy(protected_words=["ŽELINKA", "Harrow"] * is_named)
    result_df = sanitising.sanitise(docs(make_documents(texts)), policy).where(
        "doc_id < 10"
    )
    stripped_texts = [
        re.sub(r"\[\w+]", "", row[1])
        for row in values(result_df, "doc_id", "sanitised_text")
    ]
    assert stripped_texts == [template.format("") for template in templates] * 2


def test_unspaced_text_is_redacted_only_near_emails_and_at_protected_names(docs):
    prefix, suffix = (
        "".join(map(chr, range(start, start + 200))) for start in (0x4E00, 0x5E00)
    )
    texts = [f"{prefix}z@example.org{suffix}", "请问王小明先生和李。小明"]
    texts += [f"请问小明先生和 u{n}@example.org" for n in range(300)]
    result_df = sanitising.sanitise(
        docs(make_documents(texts)),
        SanitisationPolicy(protected_words=["王小明", "李"]),
    )
    text_by_id = dict(values(result_df, "doc_id", "sanitised_text"))
    assert text_by_id[0].replace("[email]", "") == prefix[:-4] + suffix[4:]
    assert text_by_id[1] == "请问[protected]先生和[protected]。小明"


def reference_redacted_words(texts, policy):
    """Map each text to the words to redact. Assumes only space-separated words and emails."""
    doc_freq = Counter(token for text in texts for token in set(text.split()))
    contexts = defaultdict(set)
    cooccurrences = Counter()
    companion_texts = defaultdict(set)
    for text in texts:
        words = [token for token in text.split() if "@" not in token]
        for pos, entity in enumerate(text.split()):
            context = (
                words[max(pos - policy.reach, 0) : pos + policy.reach]
                if "@" in entity
                else []
            )
            for term in set(context):
                contexts[entity, term].add(tuple(sorted(context)))
                cooccurrences[entity, term] += 1
                if (
                    term
                    in words[
                        max(pos - policy.companion_reach, 0) : pos
                        + policy.companion_reach
                    ]
                ):
                    companion_texts[entity, term].add(text)
    redacted = defaultdict(set)
    for (entity, term), pair_contexts in contexts.items():
        entity_bits = math.log2(len(texts) / doc_freq[entity])
        n_without_entity = doc_freq[term] - cooccurrences[entity, term]
        disclosed_bits = entity_bits + math.log2(
            len(pair_contexts) / (len(pair_contexts) + n_without_entity)
        )
        if disclosed_bits < policy.max_disclosure * entity_bits:
            continue
        is_companion = (
            cooccurrences[entity, term] == doc_freq[entity]
            and disclosed_bits >= policy.companion_bits
        )
        for text in (
            texts
            if len(pair_contexts) >= policy.min_contexts
            else [*companion_texts[entity, term]] * is_companion
        ):
            redacted[text].add(term)
    return redacted


def test_term_spans_match_reference_disclosure_calculation(docs):
    rng, texts = Random(4), []
    for n in range(400):
        words = random_text(n, 14, 1500).split()
        user_id = int(300 ** rng.random())
        pos = rng.randrange(15)
        words[pos:pos] = rng.sample(
            [f"name{user_id}", f"u{user_id}@example.org"], 1 + (n % 4 > 0)
        )
        texts += [" ".join(words)] * (1 + (n % 50 == 0))
    policy = SanitisationPolicy(max_disclosure=0.9, reach=5)
    redacted = reference_redacted_words(texts, policy)
    expected = [
        [m.span() for m in re.finditer(r"\S+", t) if m[0] in redacted[t]] for t in texts
    ]
    result = (
        sanitising.sanitise(docs(make_documents(texts)), policy)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [span[1:] for span in row.spans if span.kind == "term"] for row in result
    ] == expected
    assert 100 < sum(map(bool, expected)) < len(texts)


def test_empty_input_returns_no_rows(docs):
    assert sanitising.sanitise(docs([])).collect() == []
