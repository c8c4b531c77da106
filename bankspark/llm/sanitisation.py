"""Redact personal data (PII) and the co-occurring terms that could re-identify it.

The protected entities are the identifiers in the corpus. Masking one is not enough if a name or
street in the same text occurs almost nowhere else. The disclosure risk of a term ``t`` for an entity ``e`` is
estimated from corpus-wide document frequencies and co-occurrence counts, regardless of distance in the text::

    disclosure = PMI(e, t) / IC(e) = log(P(e, t) / (P(e) P(t))) / -log P(e)

The score is 1 if the term uniquely identifies the entity, and 0 if the two are independent. A word at or
above the threshold is generalised to its prefix, or fully redacted if the prefix also reaches the threshold.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    log,
    sha2,
    size,
    struct,
    try_divide,
    unhex,
    when,
)

from bankspark.llm.frames import cast_id, map_chunks, stored, text_of
from bankspark.llm.identifiers import (
    Span,
    normalize_identifier,
    find_identifiers,
    may_contain_identifier,
)
from bankspark.llm.words import ALPHANUMERIC_WORD, Words, alphanumeric
from bankspark.operators.joins import join_aggregate, tiled_join, union_all

# Number of leading characters kept when a word is generalised.
STEM_LENGTH = 3

_WORD_PATTERN = re.compile(ALPHANUMERIC_WORD)
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_CONTENTS_SCHEMA = (
    "digest binary, mentions array<struct<entity: string, near: array<string>>>,"
    " terms array<string>, glued array<string>"
)

# Prevents floating-point error from pruning a term that is exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DisclosureRule:
    """A term reveals an entity if its disclosure score is at least ``threshold``.

    The two co-occur when one text contains both, and must do so in at least ``min_texts`` distinct texts.
    With ``min_texts=1``, a single text is enough for a word within ``context_words`` words of the entity,
    which errs on the side of privacy. A more distant word needs a second text, since with only one text
    every rare word in it would uniquely identify the entity.
    """

    threshold: float = 0.9
    min_texts: int = 1
    context_words: int = 10


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Return ``doc_id, text, spans`` for each ``doc_id, text`` row, with the text redacted.

    Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``; a revealing word becomes
    ``Abc*`` or ``[TERM]`` throughout each text that contains the entity it reveals. ``spans`` lists
    ``kind, start, end`` as code point offsets into the original: identifiers by kind and start, then the terms.

    Texts without an identifier are unchanged, and a null text becomes an empty string. Ids do not
    affect redaction, and duplicate rows produce identical output.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return _sanitise(
        docs.select(cast_id().alias("row"), text_of()), rule
    ).withColumnRenamed("row", "doc_id")


def sanitise_documents(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Redact ``text``, preserving all rows and columns. Recompute ``n_chars``, if present, for changed rows."""
    redacted = _sanitise(docs.select(struct("*").alias("row"), text_of()), rule)
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(
        when(size("spans") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _sanitise(docs: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Redact ``row, text`` rows into ``row, text, spans``. Only texts that may contain an identifier are shuffled."""
    candidates = docs.filter(may_contain_identifier("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    find_mentions = partial(_find_mentions, context_words=rule.context_words)
    contents = map_chunks(candidates.drop("row"), find_mentions, _CONTENTS_SCHEMA)
    contents = stored(
        contents.groupBy(contents.columns).agg(count("*").alias("copies"))
    )

    num_docs = lit(docs.count())
    pairs = stored(
        _find_candidate_pairs(
            contents, _compute_document_frequencies(docs, contents), num_docs, rule
        )
    )
    revealing_terms = join_aggregate(
        pairs,
        _filter_revealing_pairs(pairs, num_docs, rule),
        ["entity", "term"],
        "inner",
    )
    revealing_terms = stored(
        revealing_terms.groupBy("digest").agg(collect_set("term").alias("revealing"))
    )

    redacted = map_chunks(
        candidates.join(revealing_terms, "digest", "left"),
        _redact_chunk,
        f"text string, spans {_SPANS_TYPE}",
        ["row"],
    )
    return redacted.unionByName(
        docs.filter(~may_contain_identifier("text")).withColumn(
            "spans", array().cast(_SPANS_TYPE)
        )
    )


def _compute_document_frequencies(docs: DataFrame, contents: DataFrame) -> DataFrame:
    """Return each term's document frequency as ``term, with_term``."""
    counts = map_chunks(
        docs.select("text"), _count_terms, "term string, documents bigint"
    )
    fragment_counts = contents.select(
        explode("glued").alias("term"), col("copies").alias("documents")
    )
    return (
        counts.unionByName(fragment_counts)
        .groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
    )


def _find_candidate_pairs(
    contents: DataFrame, doc_freqs: DataFrame, num_docs: Column, rule: DisclosureRule
) -> DataFrame:
    """Return one row per text, entity and co-occurring term, pruning pairs that cannot satisfy the rule.

    A term whose document frequency exceeds an entity's ``ceiling`` stays below the threshold even if it occurs
    in all of the entity's documents. An entity found in only one text can only be revealed by nearby words.
    """
    mentions = contents.select("digest", "copies", inline("mentions"))
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), count("*").alias("texts")
    )
    max_doc_freq = (
        F.pow("with_entity", rule.threshold)
        * F.pow(num_docs, 1 - rule.threshold)
        * (1 + _TOLERANCE)
    )
    entity_stats = entity_stats.filter(col("texts") >= rule.min_texts).withColumn(
        "ceiling", max_doc_freq
    )
    mentions = stored(join_aggregate(mentions, entity_stats, "entity", "inner"))
    recurring = mentions.filter("texts > 1")

    doc_terms = contents.join(
        recurring.groupBy("digest").agg(F.max("ceiling").alias("ceiling")), "digest"
    )
    doc_terms = doc_terms.select("digest", "ceiling", explode("terms").alias("term"))
    terms = union_all(
        [mentions.withColumn("term", explode("near")).drop("near", "texts"), doc_terms]
    )
    within_freq_limit = col("with_term") <= col("ceiling")
    terms = stored(
        join_aggregate(terms, doc_freqs, "term", "inner").filter(within_freq_limit)
    )

    nearby = terms.filter("entity IS NOT NULL").withColumn("is_near", lit(True))
    distant = tiled_join(
        recurring,
        terms.filter("entity IS NULL").select("digest", "term", "with_term"),
        "digest",
    )
    distant = distant.filter(
        within_freq_limit & ~array_contains("near", col("term"))
    ).withColumn("is_near", lit(False))
    columns = (
        "digest",
        "copies",
        "entity",
        "with_entity",
        "term",
        "with_term",
        "is_near",
    )
    return nearby.select(*columns).unionByName(distant.select(*columns))


def _filter_revealing_pairs(
    pairs: DataFrame, num_docs: Column, rule: DisclosureRule
) -> DataFrame:
    """Return the ``entity, term`` pairs that satisfy the disclosure rule."""
    counts = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("with_both"),
        count("*").alias("texts"),
        bool_or("is_near").alias("is_near"),
    )
    has_min_support = (col("texts") >= rule.min_texts) & (
        col("is_near") | (col("texts") > 1)
    )
    information_content = log(num_docs / col("with_entity"))
    disclosure = 1 + try_divide(
        log(col("with_both") / col("with_term")), information_content
    )
    return counts.filter(has_min_support & (disclosure >= rule.threshold)).select(
        "entity", "term"
    )


def _stem(word: str) -> str:
    return f"{word[:STEM_LENGTH]}*"


def _extract_terms(words: Iterable[str]) -> set[str]:
    lowercased = set(map(str.lower, set(words)))
    return {*lowercased, *map(_stem, lowercased)}


def _count_terms(chunk: pa.RecordBatch) -> dict:
    words = Words.of(chunk["text"], alphanumeric)
    lowercased = [
        word.lower() for word in words.vocabulary.to_numpy(zero_copy_only=False)
    ]
    postings = [
        words.uses(pa.array(forms, pa.string()))
        for forms in (lowercased, list(map(_stem, lowercased)))
    ]
    return {
        "term": pa.concat_arrays([terms for terms, _, _ in postings]),
        "documents": np.concatenate(
            [np.bincount(term_ids) for _, _, term_ids in postings]
        ),
    }


def _find_non_identifier_words(text: str, identifiers: list[Span]) -> list[re.Match]:
    blanks = {
        span: " " * (span.end - span.start)
        for span in _merge_overlapping_spans(identifiers)
    }
    return list(_WORD_PATTERN.finditer(_replace(text, blanks)))


def _find_mentions(chunk: pa.RecordBatch, context_words: int) -> dict:
    """Return one row per text with an identifier, listing its entities with their context terms, and all its terms.

    ``glued`` holds the terms that appear only after an identifier is removed from a longer word.
    """
    contents = {"digest": [], "mentions": [], "terms": [], "glued": []}
    for digest, text in zip(chunk["digest"].to_pylist(), chunk["text"].to_pylist()):
        identifiers = find_identifiers(text)
        if not identifiers:
            continue
        words, entity_contexts = _find_non_identifier_words(
            text, identifiers
        ), defaultdict(set)
        for span in identifiers:
            word_idx = bisect_left(words, span.start, key=re.Match.start)
            context = words[max(0, word_idx - context_words) : word_idx + context_words]
            entity_contexts[normalize_identifier(text, span)].update(
                word[0] for word in context
            )
        original_words = set(_WORD_PATTERN.findall(text))
        terms = _extract_terms(original_words)
        fragment_terms = (
            _extract_terms({word[0] for word in words} - original_words) - terms
        )
        contents["digest"].append(digest)
        contents["mentions"].append(
            [
                (entity, sorted(_extract_terms(context)))
                for entity, context in entity_contexts.items()
            ]
        )
        contents["terms"].append(sorted(terms | fragment_terms))
        contents["glued"].append(sorted(fragment_terms))
    return contents


def _redact_chunk(chunk: pa.RecordBatch) -> dict:
    redacted = {"text": [], "spans": []}
    for text, revealing_terms in zip(
        chunk["text"].to_pylist(), chunk["revealing"].to_pylist()
    ):
        identifiers, revealing_terms = find_identifiers(text), set(
            revealing_terms or ()
        )
        term_masks = {
            Span("term", *word.span()): _generalise_word(word[0], revealing_terms)
            for word in (
                _find_non_identifier_words(text, identifiers) if revealing_terms else ()
            )
            if word[0].lower() in revealing_terms
        }
        identifier_masks = {
            span: f"[{span.kind.upper()}]"
            for span in _merge_overlapping_spans(identifiers)
        }
        redacted["text"].append(_replace(text, identifier_masks | term_masks))
        redacted["spans"].append([*identifiers, *term_masks])
    return redacted


def _generalise_word(word: str, revealing_terms: set[str]) -> str:
    return (
        _stem(word)
        if len(word) > STEM_LENGTH and _stem(word.lower()) not in revealing_terms
        else "[TERM]"
    )


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the span that starts first."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _replace(text: str, replacements: dict[Span, str]) -> str:
    parts, last_end = [], 0
    for span in sorted(replacements, key=lambda span: span.start):
        parts += [text[last_end : span.start], replacements[span]]
        last_end = span.end
    return "".join([*parts, text[last_end:]])
