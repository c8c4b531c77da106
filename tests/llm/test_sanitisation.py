"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from bankspark.llm.identifiers import normalize_identifier, find_identifiers
from bankspark.llm.queries import personal_data_spans
from bankspark.llm.sanitisation import DisclosureRule, sanitise, sanitise_documents
from bankspark.llm.words import ALPHANUMERIC_WORD
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    read_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

FRAGMENTS = [*"a_.@+- (é😀", "1", "25", "256", "007", "1.2.", "b.c", "4111111111111111"]
BACKGROUND_DOCS = [
    (100 + n, f"write to the quiet office or ask at number {n % 7} today")
    for n in range(60)
]
FILLER = " ".join(["write to the office"] * 10)


def is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def reference_pii_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid_pii(kind, match[0])
    ]


def reference_term_spans(texts: list[str]) -> dict[str, list[tuple]]:
    """Return each text's disclosing term spans under the default rule by scoring all entity-term pairs."""
    entity_doc_freq = Counter()
    term_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    context_pairs = set()
    non_pii_words = {}
    for text in texts:
        spans, masked_text = find_identifiers(text), text
        for _, start, end in spans:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        non_pii_words[text] = words = list(re.finditer(ALPHANUMERIC_WORD, masked_text))
        for span in spans:
            word_index = sum(word.start() < span.start for word in words)
            context_pairs.update(
                (normalize_identifier(text, span), word[0].lower())
                for word in words[max(0, word_index - 10) : word_index + 10]
            )
        entities = {normalize_identifier(text, span) for span in spans}
        terms = {
            word[0].lower() for word in [*words, *re.finditer(ALPHANUMERIC_WORD, text)]
        }
        entity_doc_freq.update(entities)
        term_doc_freq.update(terms)
        for pair in product(entities, terms):
            cooccurrences[pair].append(text)
    disclosing_terms = set()
    for (entity, term), shared_texts in cooccurrences.items():
        disclosure = 1 + math.log(len(shared_texts) / term_doc_freq[term]) / math.log(
            len(texts) / entity_doc_freq[entity]
        )
        if disclosure >= 0.9 and (
            (entity, term) in context_pairs or len(set(shared_texts)) > 1
        ):
            disclosing_terms.update((text, term) for text in shared_texts)
    return {
        text: [
            word.span()
            for word in non_pii_words[text]
            if (text, word[0].lower()) in disclosing_terms
        ]
        for text in texts
    }


def run_spark_sanitisation(spark, rows: list[tuple], **rule) -> dict:
    result_df = sanitise(
        make_documents_df(spark, rows + BACKGROUND_DOCS), DisclosureRule(**rule)
    )
    return dict(result_df.filter("doc_id < 100").select("doc_id", "text").collect())


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_identifiers_match_reference_patterns(fragments):
    assert find_identifiers("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} {'0' * 5000}.1.1.1 a@b.example"
    assert [span.kind for span in find_identifiers(text)] == ["email", "ip"]


def test_reports_all_identifier_spans_in_sample(spark, small):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, small).collect()
    }
    assert any("term" in row.spans for row in rows_by_id.values())
    for doc_id, text in read_rows(small, "documents", "doc_id", "text"):
        spans, row = reference_pii_spans(text), rows_by_id.pop(doc_id)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert re.sub(r",term:\d+:\d+", "", row.spans) == serialised_spans
    assert not rows_by_id


def test_disclosing_terms_are_generalised_or_redacted(spark):
    rows = [
        (1, "write to Zyx Quillfeather at zq@mail.example today, Zyx"),
        (2, "ask “Zyx” Quillfeather or Norbert at ZQ@mail.example"),
    ]
    assert run_spark_sanitisation(spark, rows, min_texts=2) == {
        1: "write to [TERM] Qui* at [EMAIL] today, [TERM]",
        2: "ask “[TERM]” Qui* or Norbert at [EMAIL]",
    }


def test_masks_single_occurrence_term_near_entity(spark):
    assert run_spark_sanitisation(
        spark, [(1, "ask Quillfeather at 10.0.0.1 today")]
    ) == {1: "ask Qui* at [IP] today"}


def test_threshold_applies_to_score_from_document_frequencies(spark):
    rows = [
        (1, "Zyx at 10.0.0.1"),
        (2, "ask Zyx at 10.0.0.1"),
        (3, "Zyx alone"),
        (4, "Zyx again"),
    ]
    # Of 64 documents, 2 contain the entity and 4 contain the term: log(64 * 2 / (2 * 4)) / log(64 / 2) = 0.8.
    assert run_spark_sanitisation(spark, rows, threshold=0.81)[1] == "Zyx at [IP]"
    assert run_spark_sanitisation(spark, rows, threshold=0.79) == {
        1: "[TERM] at [IP]",
        2: "ask [TERM] at [IP]",
        **dict(rows[2:]),
    }


def test_min_texts_counts_only_distinct_texts(spark):
    rows = [
        (1, "Zyx at 10.0.0.1"),
        (2, "Zyx at 10.0.0.1"),
        (3, "Vok to the 10.0.0.2"),
        (4, "Vok at the 10.0.0.2"),
    ]
    assert run_spark_sanitisation(spark, rows, context_words=2, min_texts=2) == {
        1: "Zyx at [IP]",
        2: "Zyx at [IP]",
        3: "[TERM] to the [IP]",
        4: "[TERM] at the [IP]",
    }


def test_redacts_distant_term_cooccurring_in_two_distinct_texts(spark):
    rows = [(n, f"Zyx Vok {FILLER} zq@mail.example") for n in (1, 2)] + [
        (3, f"zq@mail.example {FILLER} Zyx")
    ]
    expected = {
        1: f"[TERM] Vok {FILLER} [EMAIL]",
        2: f"[TERM] Vok {FILLER} [EMAIL]",
        3: f"[EMAIL] {FILLER} [TERM]",
    }
    assert run_spark_sanitisation(spark, rows) == expected


def test_disclosure_counts_nearby_distant_and_concatenated_occurrences(spark):
    rows = [
        (1, "Zyx 10.0.0.1"),
        (2, f"Zyx {FILLER} 10.0.0.1"),
        (3, f"10.0.0.1 {FILLER} Zyx"),
        (4, "Zyx10.0.0.1"),
    ]
    expected = {
        doc_id: text.replace("Zyx", "[TERM]").replace("10.0.0.1", "[IP]")
        for doc_id, text in rows
    }
    assert run_spark_sanitisation(spark, rows, threshold=1.0) == expected


def test_pruned_term_spans_match_brute_force_on_sample(spark, small):
    rows = read_rows(small, "documents", "doc_id", "text")
    expected = reference_term_spans([text for _, text in rows])
    result_df = (
        sanitise(make_documents_df(spark, rows))
        .select("doc_id", inline("spans"))
        .filter("kind = 'term'")
    )
    spans = [(doc_id, *span) for doc_id, text in rows for span in expected[text]]
    assert collect_multiset(result_df, "doc_id", "start", "end") == to_multiset(spans)


def test_edge_case_rows(spark):
    redactions = {
        "😀 +1 (555) 010-9999, 4111-1111-1111-1111": "😀 [PHONE], [CARD]",
        "+192.168.100.200": "[PHONE]",
    }
    rows = make_edge_case_rows() + [
        (doc_id, text) for text in redactions for doc_id in (None, 8, 8)
    ]
    docs_df = make_documents_df(spark, rows).withColumn("n_chars", lit(-1))
    result_df = sanitise_documents(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (
            (doc_id, redactions[text], len(redactions[text]))
            if text in redactions
            else (doc_id, text, -1)
        )
        for doc_id, text in rows
    ]
    assert collect_multiset(result_df, "doc_id", "text", "n_chars") == to_multiset(
        expected
    )


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    result_df = sanitise(
        make_documents_df(spark, [(1, "Zyx a@b.example"), (2, "a@b.example Zyx")])
    )
    assert collect_multiset(result_df, "text") == to_multiset(
        [("Zyx [EMAIL]",), ("[EMAIL] Zyx",)]
    )


def test_empty_input(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0
