"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks and hashed DOM subtrees. Spark counts the subtrees per
host, and those that recur across many of the host's pages are removed from all of them.
Frequency cannot detect boilerplate that differs on every page, such as ads and reader comments, or any
on a host with few pages, so blocks that the markup identifies as non-article content are removed too.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    col,
    collect_list,
    count_distinct,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from bankspark.llm.frames import (
    broadcast_if_small,
    cast_id,
    map_chunks,
    prevent_inlining,
    stored,
    text_of,
)
from bankspark.llm.page_outline import OUTLINE_SCHEMA, outline
from bankspark.operators.joins import join_aggregate

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)

# Minimum length for a block to count as prose; shorter blocks may be headings, dates or counters.
PROSE_CHARS = 40


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 5,
    min_box_fraction: float = 0.02,
    min_fraction: float = 0.9,
) -> DataFrame:
    """Return ``page_id, url, text, template_blocks`` for each ``page_id, url, html`` row.

    A subtree is part of the template if it appears on at least ``min_pages`` and ``min_fraction`` of its
    host's pages. That fraction is high because real content can repeat too. Boxes beside the content, which a
    site may rotate, only need ``min_box_fraction``. Pages with the same article body count once, even if short
    lines around it differ, so duplicate articles are not mistaken for a template. The bulk of a marked-up
    article's prose is never removed. ``template_blocks`` counts the blocks under recurring subtrees.

    Blocks are joined by a blank line, with HTML entities decoded and whitespace collapsed. Null, empty
    and malformed HTML yield whatever text is available. A page whose URL is null or has no host belongs
    to no site and is filtered by markup only. Ids do not affect extraction, and duplicate rows get identical
    results. Pages are never truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    rows = pages.select(cast_id("page_id"), col("url").cast("string"), text_of("html"))
    outlines = stored(
        map_chunks(rows, _outline_pages, OUTLINE_SCHEMA, keep=["page_id", "url"])
    )
    hostname = lower(regexp_extract("url", _HOST_PATTERN, 1))
    outlines = outlines.withColumn("host", when(hostname != "", xxhash64(hostname)))
    outlines = outlines.withColumn(
        "best_standing", prevent_inlining(array_min(transform("blocks", _content_rank)))
    )
    outlines = outlines.withColumn(
        "content", prevent_inlining(_content_block_indices())
    )
    outlines = outlines.withColumn(
        "prose",
        F.filter("content", lambda number: length(_block_text(number)) >= PROSE_CHARS),
    )

    templates = stored(
        _detect_templates(outlines, min_pages, min_box_fraction, min_fraction)
    )
    num_template_hashes = templates.agg(F.sum(size("template"))).first()[0] or 0
    annotated = outlines.join(
        broadcast_if_small(templates, num_template_hashes), "host", "left"
    )
    annotated = annotated.withColumn(
        "recurring", prevent_inlining(array_intersect("subtrees.hash", "template"))
    )
    template_subtrees = F.filter(
        "subtrees", lambda subtree: array_contains("recurring", subtree["hash"])
    )
    template_indices = array_distinct(
        flatten(
            transform(
                template_subtrees,
                lambda subtree: sequence(subtree["first"], subtree["last"]),
            )
        )
    )
    annotated = annotated.withColumn("covered", prevent_inlining(template_indices))
    annotated = annotated.withColumn(
        "story",
        prevent_inlining(F.filter(array_intersect("covered", "prose"), _in_article)),
    )
    protected_indices = when(
        2 * _count_block_chars("story") > _count_block_chars("content"), col("story")
    ).otherwise(array())
    main_blocks = transform(
        array_except("content", array_except("covered", protected_indices)), _block_text
    )
    return annotated.select(
        "page_id",
        "url",
        array_join(main_blocks, "\n\n").alias("text"),
        size("covered").alias("template_blocks"),
    )


def _outline_pages(chunk: pa.RecordBatch) -> dict:
    blocks, subtrees = zip(*map(outline, chunk["text"].to_pylist()))
    return {"blocks": blocks, "subtrees": subtrees}


def _content_rank(block: Column) -> Column:
    """Rank a block as main content, lowest first: marked-up article, unmarked text, then article inside boilerplate."""
    outside_boilerplate = block["furniture"] == 0
    return when(block["in_article"], 2 * block["furniture"]).when(
        outside_boilerplate, 1
    )


def _content_block_indices() -> Column:
    """Return the indices of the blocks with the best content rank on their page."""
    indices = transform(
        "blocks",
        lambda block, number: when(
            _content_rank(block) == col("best_standing"), number
        ),
    )
    return array_compact(indices)


def _block_text(number: Column) -> Column:
    return col("blocks")[number]["text"]


def _in_article(number: Column) -> Column:
    return col("blocks")[number]["in_article"]


def _count_block_chars(indices_col: str) -> Column:
    return aggregate(
        indices_col,
        lit(0).cast("bigint"),
        lambda total, number: total + length(_block_text(number)),
    )


def _detect_templates(
    outlines: DataFrame, min_pages: int, min_box_fraction: float, min_fraction: float
) -> DataFrame:
    """Return ``host, template``. Each hash must be on a fixed fraction of pages, so the lists do not grow with host size."""
    subtrees = array_distinct(
        transform(
            "subtrees", lambda subtree: struct(subtree["hash"], subtree["is_box"])
        )
    )
    article_body = when(
        2 * _count_block_chars("prose") > _count_block_chars("content"), col("prose")
    ).otherwise(col("content"))
    article_body = xxhash64(transform(article_body, _block_text)).alias("story")
    pages = stored(
        outlines.dropna(subset="host").select(
            "host", article_body, subtrees.alias("subtrees")
        )
    )
    host_page_counts = pages.groupBy("host").agg(
        count_distinct("story").alias("host_pages")
    )
    occurrences = pages.select(
        "host", "story", inline("subtrees").alias("hash", "is_box")
    ).distinct()
    subtree_counts = (
        occurrences.groupBy("host", "hash", "is_box")
        .count()
        .filter(col("count") >= min_pages)
    )
    threshold = when(col("is_box"), min_box_fraction).otherwise(min_fraction)
    recurring = join_aggregate(
        subtree_counts, host_page_counts, "host", "inner"
    ).filter(col("count") / col("host_pages") >= threshold)
    return recurring.groupBy("host").agg(collect_list("hash").alias("template"))
