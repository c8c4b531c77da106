"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

A phrase's terms are processed from rarest to most common. Subtracting the rarest term's offset in the
phrase from its positions gives the candidate start positions. Intersecting with the second rarest
term eliminates nearly all false candidates, so the long posting lists of common terms are only read
for the few remaining documents.

A fixed-size Bloom filter restricts postings to the query terms before they are joined to any other table,
so the rest of the index is never shuffled, regardless of the number of phrases.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    shiftright,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from bankspark.llm.frames import (
    broadcast_if_small,
    document_key,
    cast_id,
    prevent_inlining,
    stored,
    text_of,
)
from bankspark.operators.joins import join_aggregate

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Number of term partitions in a written index. One extra partition holds the document metadata rows.
TERM_SHARDS = 256

# Maximum number of 64-bit words (one per row) in the Bloom filter, so it can always be broadcast. With a
# million terms the false positive rate is about 1 in 30, which costs time but does not affect results.
FILTER_WORDS = 2**17

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_COLUMNS = ["doc_key", "phrase_id", "start", "length"]
_POSTING_SCHEMA = "term string, doc_key binary, position int, document struct<doc_id: long, n_words: long>, shard int"


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Lowercase only the letters A-Z. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, _UPPER_CASE, _UPPER_CASE.lower())
    )


def build_postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Index ``doc_id, text`` rows as ``term, doc_key, position, document``, ready to be written as a table.

    Positions are zero-based word offsets. Each input row also gets a metadata row at position -1, with a
    null term and a ``document`` struct of ``doc_id`` and ``n_words``. If the phrases are known, pass ``terms``,
    a DataFrame of ``term`` values, to restrict the index to them; a few false positives may remain.
    """
    # The leading null becomes the metadata row, so each text is tokenised only once.
    words = concat(array(lit(None).cast("string")), extract_words(text_of()))
    tokenised = docs.select(
        cast_id(), document_key(), prevent_inlining(words).alias("words")
    )
    tokenised = tokenised.select(
        "doc_id",
        "doc_key",
        (size("words") - 1).cast("bigint").alias("n_words"),
        "words",
    )
    tokens = tokenised.select(
        "doc_id", "doc_key", "n_words", posexplode("words").alias("place", "word")
    )
    postings = tokens.select(
        term_of(col("word")).alias("term"),
        "doc_key",
        (col("place") - 1).alias("position"),
        when(col("place") == 0, struct("doc_id", "n_words")).alias("document"),
    )
    return (
        postings
        if terms is None
        else _sifted(postings, terms, always=col("position") < 0)
    )


def write_index(docs: DataFrame, path: str) -> None:
    """Write the full index of ``doc_id, text`` rows to the new directory ``path``, for reuse across searches.

    Each posting list is stored in a single partition, in files sorted by term. A common term's list
    is split across as many tasks and files as its size requires.
    """
    postings = (
        build_postings(docs)
        .withColumn("shard", _term_shard(col("term")))
        .hint("rebalance", "shard")
    )
    postings.sortWithinPartitions(
        "shard", "term", "doc_key", "position"
    ).write.partitionBy("shard").parquet(path)


def read_index(spark: SparkSession, path: str, phrases: DataFrame) -> DataFrame:
    """Read a written index, pruning term partitions that contain none of the phrases' ``terms``."""
    shards = get_phrase_terms(phrases).select(_term_shard(col("term"))).distinct()
    index = spark.read.schema(_POSTING_SCHEMA).parquet(path)
    return index.filter(
        col("shard").isin(TERM_SHARDS, *(shard for (shard,) in shards.collect()))
    ).drop("shard")


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_key, doc_id, n_words`` for each indexed row."""
    return index.filter(col("position") < 0).select("doc_key", "document.*")


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Return every match of ``phrase_id, terms`` rows, as ``doc_key, phrase_id, start, length, distance``.

    A phrase matches when each term is within ``slack`` words of its expected position, anchored on
    the rarest term. ``distance`` is the maximum displacement of any term, so 0 means an exact
    match. Phrase ids must be unique and of fixed width.
    """
    ranked_terms = stored(_rank_terms_by_rarity(index, phrases))
    rank = col("rank")
    rarest = ranked_terms.filter(rank == 1).drop("rank")
    anchors = (
        _sifted(index, rarest)
        .join(_broadcast_terms_if_small(rarest), "term")
        .withColumn("start", expr("position - offset"))
    )
    matches = stored(
        anchors.select(*_MATCH_COLUMNS, lit(0).alias("distance")).distinct()
    )
    for rank_filter in (rank == 2, rank > 2):
        terms = ranked_terms.filter(rank_filter).drop("rank", "length")
        doc_keys = stored(matches.select("doc_key").distinct())
        # Use an inner join, because Catalyst would push a semi join below the Bloom filter.
        postings = _sifted(index, terms).join(
            broadcast_if_small(doc_keys, doc_keys.count()), "doc_key"
        )
        matches = stored(
            _intersect_postings(
                matches, _broadcast_terms_if_small(terms), postings, slack
            )
        )
    return matches


def get_phrase_terms(phrases: DataFrame) -> DataFrame:
    """Explode the phrases into ``term`` rows, suitable for the ``terms`` argument of ``build_postings``."""
    return phrases.select(explode("terms").alias("term"))


def _sifted(
    postings: DataFrame, terms: DataFrame, always: Column | None = None
) -> DataFrame:
    """Bloom-filter postings by ``terms`` without shuffling them, allowing false positives. Each term sets 3 bits of one word."""
    word_idx = pmod(shiftright(xxhash64("term"), 18), lit(FILTER_WORDS)).alias("word")
    # No mask is needed: shifting a long uses only the lowest six bits of the shift amount.
    bitmask = expr(
        " | ".join(f"shiftleft(1L, shiftright(hash(term), {6 * i}))" for i in range(3))
    )
    bloom = terms.groupBy(word_idx).agg(bit_or(bitmask).alias("bits"))
    might_contain = bitwise_not("bits").bitwiseAND(bitmask) == 0
    joined = postings.select("*", word_idx).join(broadcast(bloom), "word", "left")
    return joined.filter(
        might_contain if always is None else always | might_contain
    ).select(postings.columns)


def _term_shard(term: Column) -> Column:
    return coalesce(crc32(term) % TERM_SHARDS, lit(TERM_SHARDS)).cast("int")


def _broadcast_terms_if_small(terms: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``terms`` is small, counting a long term as one row per 32 bytes."""
    return broadcast_if_small(
        terms, terms.agg(F.sum(ceil(octet_length("term") / 32))).first()[0] or 0
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``phrase_id, length, offset, term, rank`` for each phrase term; rank 1 has the fewest postings."""
    counts = _sifted(index, get_phrase_terms(phrases)).groupBy("term").count()
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        join_aggregate(terms, counts, "term")
        .withColumn("rank", row_number().over(rarity_window))
        .drop("count")
    )


def _intersect_postings(
    matches: DataFrame, terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Keep the matches where each of the phrase's ``terms`` has a posting within ``slack`` of its expected position."""
    probes = matches.join(terms, "phrase_id", "left").select(
        "*", explode(lit(list(range(-slack, slack + 1)))).alias("shift")
    )
    probes = probes.withColumn("position", col("start") + col("offset") + col("shift"))
    join_keys = ["doc_key", "position", "term"]
    joined = probes.join(
        postings.select(*join_keys, lit(True).alias("found")), join_keys, "left"
    )
    # Matches of a phrase too short to have terms in this step pass through unchanged.
    displacement = when(col("found") | isnull("term"), F.abs("shift")).otherwise(
        slack + 1
    )
    by_term = joined.groupBy(*_MATCH_COLUMNS, "offset").agg(
        F.min(greatest("distance", displacement)).alias("distance")
    )
    return (
        by_term.groupBy(_MATCH_COLUMNS)
        .agg(F.max("distance").alias("distance"))
        .filter(col("distance") <= slack)
    )
