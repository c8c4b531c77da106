"""SpotSigs: fingerprints built from the content words that follow stopwords.

Stopwords such as articles and auxiliaries are frequent in prose and rare in menus and lists.
Each one anchors a signature made of the stopword and a short chain of the content words after it. A text's
fingerprint is its set of signatures, and texts are compared by the Jaccard similarity of their sets.

Anchors alone would leave lists and short texts without signatures. Other words therefore act as fallback
anchors in long runs without one, and every fingerprint is backfilled to a minimum size. Both fallbacks phase
in gradually: whatever the length of a text or run, adding one word changes at most a few signatures.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from bankspark.llm.arrays import to_list_array, run_start_mask
from bankspark.llm.frames import column_named, cast_id, map_chunks, text_of
from bankspark.llm.words import Words, alphanumeric, hash_strings

# The articles and the most common auxiliaries, prepositions, conjunctions and other function words
# of English, German, French and Spanish.
ANCHORS = tuple(
    "a an the is are was were be been can will have has had do does did"
    " of and to in that it for on with as at by"
    " der die das den dem ein eine einen ist sind war wird hat und zu von mit nicht auf"
    " le la les un une des est sont ont de du et à en que qui dans pour"
    " el los las una es son fue del y por con para se".split()
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpotRule:
    """Signature extraction rule: a chain takes every ``distance``-th content word after its anchor, up to ``chain`` words.

    An anchor with an empty chain produces no signature. A non-anchor word followed by a full chain also starts
    one if its run of non-anchor words is longer than a per-word threshold. That threshold is derived from the
    word's hash and is between one and three times a chain's ``reach``.

    A text with fewer than ``least_signatures`` chains is backfilled with fallback signatures: the unigrams,
    bigrams and other full chains with the lowest hashes. Each additional chain replaces one fallback.
    """

    anchors: tuple[str, ...] = ANCHORS
    distance: int = 2
    chain: int = 3

    @property
    def reach(self) -> int:
        """The number of content words that a full chain spans."""
        return self.distance * self.chain

    @property
    def least_signatures(self) -> int:
        """The minimum signature count. Chains that skip words miss differences in them, so more are needed per text."""
        return 5 * self.reach if self.distance > 1 else 1

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct signatures in ascending order, and each text's offset into it."""
        words = Words.of(texts, alphanumeric)
        lowercase_vocab = pc.utf8_lower(words.vocabulary)
        word_hashes = hash_strings(lowercase_vocab)[words.codes]
        is_anchor = pc.is_in(
            lowercase_vocab, pa.array(self.anchors, pa.string())
        ).to_numpy(zero_copy_only=False)[words.codes]
        run_ids = np.cumsum(run_start_mask(words.texts, is_anchor))
        run_thresholds = self.reach + (word_hashes % np.uint64(2 * self.reach)).view(
            np.int64
        )
        chain_starts = np.flatnonzero(
            is_anchor | (np.bincount(run_ids)[run_ids] > run_thresholds)
        )
        chains = _deduplicate_signatures(
            *self._chains(words, word_hashes, is_anchor, chain_starts)
        )

        shortfall = self.least_signatures - np.bincount(chains[0], minlength=len(texts))
        unigram_indices = np.flatnonzero((shortfall > 0)[words.texts])
        bigram_ends = unigram_indices[~run_start_mask(words.texts[unigram_indices])]
        fallbacks = [
            (words.texts[unigram_indices], word_hashes[unigram_indices].view(np.int64)),
            (
                words.texts[bigram_ends],
                (
                    _mix_hashes(word_hashes[bigram_ends - 1]) + word_hashes[bigram_ends]
                ).view(np.int64),
            ),
            self._chains(words, word_hashes, is_anchor, unigram_indices),
        ]
        text_ids, signatures = _backfill_signatures(chains, fallbacks, shortfall)
        return signatures, np.searchsorted(text_ids, np.arange(len(texts) + 1))

    def _chains(
        self,
        words: Words,
        word_hashes: np.ndarray,
        is_anchor: np.ndarray,
        chain_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and signature of each chain that starts at a word index in ``chain_starts``."""
        content_indices = np.flatnonzero(~is_anchor)
        text_ids = words.texts[chain_starts]
        content_starts = np.cumsum(~is_anchor)[chain_starts]
        content_ends = np.searchsorted(content_indices, words.bounds[1:])[text_ids]
        signatures = word_hashes[chain_starts]
        for step in range(1, self.chain + 1):
            positions = content_starts + step * self.distance - 1
            signatures = _mix_hashes(signatures)
            signatures[positions < content_ends] += word_hashes[
                content_indices[positions[positions < content_ends]]
            ]
        is_valid = (
            content_starts
            + np.where(is_anchor[chain_starts], self.distance, self.reach)
            <= content_ends
        )
        return text_ids[is_valid], signatures[is_valid].view(np.int64)


def compute_spot_signatures(docs: DataFrame, rule: SpotRule = SpotRule()) -> DataFrame:
    """Return ``doc_id, signatures`` for each ``doc_id, text`` row, including duplicates and rows with a null id.

    Null texts and texts without words have no signatures.
    Texts are never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    return compute_column_signatures(
        docs.select(cast_id(), "text"), "text", rule=rule
    ).toDF("doc_id", "signatures")


def compute_column_signatures(
    rows: DataFrame, *texts: str, rule: SpotRule = SpotRule()
) -> DataFrame:
    """Replace each text column with its signatures. The other columns may have any name and come first."""
    other_cols = [name for name in rows.columns if name not in texts]
    other_aliases = [f"other{n}" for n in range(len(other_cols))]
    text_aliases = tuple(f"text{n}" for n in range(len(texts)))
    rows = rows.select(*map(column_named, other_cols), *map(text_of, texts)).toDF(
        *other_aliases, *text_aliases
    )
    signature_schema = ", ".join(f"{name} array<bigint>" for name in text_aliases)
    return map_chunks(
        rows,
        partial(_compute_chunk_signatures, texts=text_aliases, rule=rule),
        signature_schema,
        keep=other_aliases,
    ).toDF(*other_cols, *texts)


def compare_versions(
    rows: DataFrame, text_col: str, *version_cols: str, rule: SpotRule = SpotRule()
) -> DataFrame:
    """Replace a row's document versions with signatures, and add each one's similarity to ``text_col`` as ``near_<version>``.

    Any existing column with that name is replaced. A null version is treated as empty text.
    """
    with_signatures = compute_column_signatures(
        rows, text_col, *version_cols, rule=rule
    )
    return with_signatures.withColumns(
        {
            f"near_{version}": jaccard_similarity(text_col, version)
            for version in version_cols
        }
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by size, so that those with similarity of at least ``threshold`` get the same or adjacent partitions."""
    return floor(log(greatest(size, lit(1))) / (1e-9 - math.log(threshold)))


def jaccard_similarity(
    left_col: str, right_col: str, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature columns; two empty sets have similarity 1.

    Pairs whose sizes alone rule out ``min_similarity`` are not compared and return 0.
    """
    sizes = (F.size(left_col), F.size(right_col))
    union_size = F.size(array_union(left_col, right_col))
    jaccard = coalesce(
        try_divide(sizes[0] + sizes[1] - union_size, union_size), lit(1.0)
    )
    fails_length_filter = try_divide(least(*sizes), greatest(*sizes)) < min_similarity
    return (
        when(fails_length_filter, 0.0).otherwise(jaccard) if min_similarity else jaccard
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER


def _deduplicate_signatures(
    text_ids: np.ndarray, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's signatures in place and return the distinct pairs. ``text_ids`` must be in ascending order."""
    for text_signatures in np.split(
        signatures, np.flatnonzero(run_start_mask(text_ids))
    ):
        text_signatures.sort()
    is_first = run_start_mask(text_ids, signatures)
    return text_ids[is_first], signatures[is_first]


def _backfill_signatures(
    chains: tuple, fallbacks: list[tuple], shortfall: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each text's sorted chains with up to ``shortfall`` of its lowest fallback signatures not already present."""
    needs_backfill = shortfall[chains[0]] > 0
    text_ids, signatures = map(
        np.concatenate, zip([column[needs_backfill] for column in chains], *fallbacks)
    )
    order = np.lexsort((signatures, text_ids))
    # The sort is stable, so a chain comes before any fallback with the same signature.
    candidates = order[
        run_start_mask(text_ids[order], signatures[order])
        & (order >= needs_backfill.sum())
    ]
    rank = np.arange(len(candidates)) - np.searchsorted(
        text_ids[candidates], text_ids[candidates]
    )
    selected = candidates[rank < shortfall[text_ids[candidates]]]
    text_ids, signatures = map(
        np.concatenate, zip(chains, (text_ids[selected], signatures[selected]))
    )
    text_order = np.argsort(text_ids, kind="stable")
    return _deduplicate_signatures(text_ids[text_order], signatures[text_order])


def _compute_chunk_signatures(
    chunk: pa.RecordBatch, texts: tuple[str, ...], rule: SpotRule
) -> dict:
    """Compute signatures once per distinct text across all of the chunk's text columns."""
    encoded = pa.concat_arrays([chunk[name] for name in texts]).dictionary_encode()
    signatures = to_list_array(*rule.signatures(encoded.dictionary)).take(
        encoded.indices
    )
    return {
        name: signatures.slice(index * len(chunk), len(chunk))
        for index, name in enumerate(texts)
    }
