"""Exact near-duplicate detection over spot signature sets, without an all-pairs comparison.

Identical sets are deduplicated before matching. With each set's signatures ordered from rarest to most
frequent in the corpus, two similar sets must share a signature in their prefixes (prefix filtering) and
fall in the same or adjacent length partitions. Sets are therefore compared only within buckets keyed by
prefix signature and length partition. A pair is pruned before verification if the two suffixes starting at
that signature are too short, or too different according to a 64-bit sketch, to reach the threshold.

A large cluster of near-duplicates would still generate all pairs, so each bucket's members are first
compared with just two centres. After that, only pairs that are not yet connected need comparing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)

from bankspark.functions.columns import alias_columns
from bankspark.llm.frames import broadcast_if_small, stored, materialize_and_clean_up
from bankspark.llm.spot_signatures import length_partition, jaccard_similarity
from bankspark.operators.components import connected_components
from bankspark.operators.joins import join_aggregate, tiled_join, union_all

JACCARD_THRESHOLD = 0.8

# Signatures are counted in this many passes, so that only one pass's shuffle files are on disk at a time.
COUNTING_PASSES = 4
_PASSES = range(COUNTING_PASSES)

# Prevents rounding errors from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-9


def find_near_duplicate_classes(
    signed: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return ``doc_id, class_id`` for each ``doc_id, signatures`` row, including duplicates.

    ``class_id`` is the smallest id reachable through pairs with Jaccard similarity of at least ``threshold``,
    and is null only if all those ids are null. Texts without signatures form one class. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return materialize_and_clean_up(
        signed.sparkSession, lambda: _assign_classes(signed, threshold)
    )


def get_duplicates(classes: DataFrame) -> DataFrame:
    """Return each distinct ``doc_id`` that ``find_near_duplicate_classes`` mapped to a smaller id, with its smallest ``class_id``."""
    return stored(
        classes.filter("class_id < doc_id")
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
    )


def with_class_ids(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Set each row's ``class_id`` to the smallest that ``find_near_duplicate_classes`` assigned to its ``doc_id``.

    A row whose id is null or has no class uses that id as its class. Only the duplicates are joined,
    which avoids shuffling wide rows as long as the duplicates are few enough to broadcast.
    """
    duplicates = get_duplicates(classes)
    joined = rows.drop("class_id").join(
        broadcast_if_small(duplicates, duplicates.count()), "doc_id", "left"
    )
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _assign_classes(signed: DataFrame, threshold: float) -> DataFrame:
    set_id = monotonically_increasing_id().alias("set_id")
    digest = struct(
        xxhash64("signatures"), xxhash64(size("signatures"), "signatures")
    ).alias("digest")
    # Split the signatures into one column per counting pass, so each pass reads only its own column.
    pass_cols = {
        f"part{pass_index}": expr(
            f"filter(signatures, s -> pmod(s, {COUNTING_PASSES}) = {pass_index})"
        )
        for pass_index in _PASSES
    }
    rows = stored(
        signed.select(
            "doc_id",
            set_id,
            digest,
            *alias_columns(size=size("signatures"), **pass_cols),
        )
    )
    distinct_sets = stored(
        rows.groupBy("digest").agg(
            F.min("set_id").alias("set_id"), F.min("doc_id").alias("first_id")
        )
    )
    entries = materialize_and_clean_up(
        signed.sparkSession,
        lambda: _find_colliding_entries(rows, distinct_sets, threshold),
    )
    # Most sets share no bucket with another set, so avoid shuffling their signatures.
    candidate_ids = stored(entries.select("entry.set_id").distinct())
    candidate_ids = broadcast_if_small(candidate_ids, candidate_ids.count())
    signature_sets = stored(
        rows.join(candidate_ids, "set_id", "semi").select(
            "set_id", concat(*pass_cols).alias("signatures")
        )
    )
    centre_links = _verify_candidate_pairs(
        _pair_with_centres(entries), signature_sets, threshold
    )
    remaining_links = _verify_candidate_pairs(
        _find_unconnected_pairs(entries, _labels(centre_links)),
        signature_sets,
        threshold,
    )

    labelled = distinct_sets.join(
        _labels(centre_links.unionByName(remaining_links)), "set_id", "left"
    )
    labelled = labelled.withColumn("label", coalesce("label", "set_id"))
    classes = join_aggregate(
        labelled,
        labelled.groupBy("label").agg(F.min("first_id").alias("class_id")),
        "label",
    )
    return rows.join(classes.select("digest", "class_id"), "digest").select(
        "doc_id", "class_id"
    )


def _find_colliding_entries(
    rows: DataFrame, distinct_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``_build_bucket_entries`` rows for ``distinct_sets``, keeping only buckets with multiple entries."""
    duplicate_ids = stored(rows.select("set_id").join(distinct_sets, "set_id", "anti"))
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    shared_postings = union_all(
        _find_shared_postings(rows, duplicate_ids, pass_index) for pass_index in _PASSES
    )
    entries = stored(_build_bucket_entries(shared_postings, threshold))
    return join_aggregate(
        entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket", "semi"
    )


def _find_shared_postings(
    rows: DataFrame, duplicate_ids: DataFrame, pass_index: int
) -> DataFrame:
    """Return ``signature, set_id, size, count`` for this pass's signatures that occur in multiple distinct sets."""
    postings = rows.join(duplicate_ids, "set_id", "anti").select(
        "set_id", "size", explode(f"part{pass_index}").alias("signature")
    )
    shared_signatures = stored(
        postings.groupBy("signature").count().filter("count > 1")
    )
    return stored(postings.join(shared_signatures, "signature"))


def _build_bucket_entries(shared_postings: DataFrame, threshold: float) -> DataFrame:
    """Return ``bucket, entry``, where ``entry.left`` is the length of the set's suffix starting at the bucket's signature.

    Each signature in the suffix flips one bit of ``entry.sketch``, so the Hamming distance between two
    sketches is a lower bound on the size of their suffixes' symmetric difference.
    """
    by_frequency_desc = Window.partitionBy("set_id").orderBy(desc("count"), "signature")
    running_window = by_frequency_desc.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketch = expr("bit_xor(shiftleft(1L, int(signature & 63)))").over(running_window)
    ranked = shared_postings.withColumns(
        {"left": row_number().over(running_window), "sketch": sketch}
    )
    prefix_postings = ranked.filter(col("left") / col("size") >= threshold - _TOLERANCE)
    partition = length_partition(col("size"), threshold)
    buckets = array(
        xxhash64("signature", partition), xxhash64("signature", partition + 1)
    )
    entry = struct("set_id", "size", "left", "sketch").alias("entry")
    return prefix_postings.select(explode(buckets).alias("bucket"), entry)


def _pair_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each entry with its bucket's centres: the entries with the longest suffix and the fewest preceding signatures."""
    longest_suffix = expr("max_by(entry, (entry.left, -entry.size, entry.set_id))")
    fewest_preceding = expr(
        "max_by(entry, (entry.left - entry.size, entry.left, entry.set_id))"
    )
    centres = entries.groupBy("bucket").agg(
        array_distinct(array(longest_suffix, fewest_preceding)).alias("centres")
    )
    return join_aggregate(entries, centres, "bucket").select(
        col("entry").alias("a"), explode("centres").alias("b")
    )


def _find_unconnected_pairs(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair entries in the same bucket with different labels, without generating pairs within its largest class."""
    labelled = entries.join(labels, col("entry.set_id") == col("set_id"), "left")
    labelled = stored(
        labelled.select(
            "bucket", "entry", coalesce("label", "entry.set_id").alias("label")
        )
    )
    labels = count("*").alias("labels"), max_by(
        "label", struct("count", "label")
    ).alias("largest")
    mixed_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(*labels)
        .filter("labels > 1")
    )
    members = stored(join_aggregate(labelled, mixed_buckets, "bucket", "inner"))
    minority_members = members.filter("label <> largest").selectExpr(
        "bucket", "entry AS a", "label AS a_label"
    )
    pairs = tiled_join(
        minority_members,
        members.selectExpr("bucket", "entry AS b", "label AS b_label"),
        "bucket",
    )
    return pairs.filter("a_label <> b_label")


def _verify_candidate_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``low, high`` set ids of the entry pairs ``a, b`` whose Jaccard similarity meets ``threshold``."""
    max_overlap = expr(
        "least(a.left, b.left, (a.left + b.left - bit_count(a.sketch ^ b.sketch)) / 2)"
    )
    can_meet_threshold = (
        max_overlap / (col("a.size") + col("b.size") - max_overlap)
        >= threshold - _TOLERANCE
    )
    ordered_ids = least("a.set_id", "b.set_id").alias("low"), greatest(
        "a.set_id", "b.set_id"
    ).alias("high")
    candidates = (
        pairs.filter(can_meet_threshold)
        .select(*ordered_ids)
        .filter("low < high")
        .distinct()
    )
    paired_sets = candidates.join(signature_sets.toDF("low", "first"), "low").join(
        signature_sets.toDF("high", "second"), "high"
    )
    return stored(
        paired_sets.filter(
            jaccard_similarity("first", "second", threshold) >= threshold
        ).select("low", "high")
    )


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links, links.count()).toDF("set_id", "label")
