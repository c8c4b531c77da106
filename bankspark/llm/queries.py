"""Queries that run each operator on a folder of Parquet tables and reduce its output to easily audited columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from bankspark.functions.columns import alias_columns
from bankspark.llm.decontamination import find_benchmark_overlap
from bankspark.llm.divergence import compute_source_divergence
from bankspark.llm.embedding_dedup import find_embedding_components
from bankspark.llm.frames import cast_id, prevent_inlining, read_table, text_of
from bankspark.llm.identifiers import IDENTIFIER_KINDS
from bankspark.llm.packing import split_documents, pack_pieces
from bankspark.llm.sanitisation import sanitise
from bankspark.llm.sharding import assign_shards
from bankspark.llm.simhash import find_simhash_components
from bankspark.llm.site_templates import extract_main_text
from bankspark.llm.spot_matching import find_near_duplicate_classes
from bankspark.llm.spot_signatures import compute_spot_signatures
from bankspark.llm.substrings import remove_repeated_passages
from bankspark.llm.token_files import read_token_files, write_token_files
from bankspark.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from bankspark.llm.vectors import is_finite
from bankspark.llm.whitening import Centre, whiten
from bankspark.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_FILE_TOKENIZER = "word_bpe_49k.json"

# The whitening audit quantises values to integers in steps of 1/64, with an offset that makes them positive.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    components = find_simhash_components(read_table(spark, folder, "documents"))
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def balanced_shards(
    spark: SparkSession, folder: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, balancing shards by bytes and co-locating identical texts."""
    docs = read_table(spark, folder, "documents")
    assignments = assign_shards(
        docs, num_shards, cast_id(), crc32(text_of()).alias("text_crc32")
    )
    return assignments.selectExpr(
        "row.doc_id",
        "size",
        "row.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the ids whose labels are held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    return fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and its offending sentences as ``start:end`` code point offsets."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, docs, folder))
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(), score="score", predicted=col("toxic").cast("int")
        ),
        _format_spans(col("sentences"), "start", "end").alias("offending_sentences"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "template_blocks",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of the identifier spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(
            _format_spans(filter_spans(*IDENTIFIER_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a summary of the matched items."""
    overlap = find_benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    metrics = alias_columns(
        n_hit=_sum_interval_lengths("hits"),
        n_items=size("items").cast("bigint"),
        items_sha256=sha2(array_join("items", ","), 256),
        contaminated=size("hits") > 0,
        n_near_items=size("near_items").cast("bigint"),
    )
    return overlap.select("doc_id", "n_words", *metrics)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a hash of the rest."""
    deduped = remove_repeated_passages(read_table(spark, folder, "documents"))
    remaining_text = concat_ws(" ", array_remove(split("text", r"[\x20\x09-\x0D]"), ""))
    return deduped.select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_removed=_sum_interval_lengths("removed"),
            kept_sha256=sha2(remaining_text, 256),
        ),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = split_documents(read_table(spark, folder, "documents"), tokenizer_file)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def token_file_contents(
    spark: SparkSession, folder: str, tokenizer_file: str = TOKEN_FILE_TOKENIZER
) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset and checksum."""
    path = new_scratch_path(spark)
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def spot_signature_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on spot signatures."""
    return find_near_duplicate_classes(
        compute_spot_signatures(read_table(spark, folder, "documents"))
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, num_components: int = 32
) -> DataFrame:
    """Return each finite embedding's whitened value on each top principal component, with validation metrics.

    ``deviation`` is the vector's squared distance from the mean times ``n`` squared, which is an
    integer; it is null on 64-bit overflow. ``explained`` is the component's explained variance ratio,
    and ``identity_error`` measures how far the whitened covariance is from the identity matrix.
    """
    vector = col("embedding").cast("array<double>")
    quantised = transform(vector, lambda x: floor(GRID_STEPS * x) + float(GRID_OFFSET))
    embeddings = read_table(spark, folder, "embeddings").filter(is_finite(vector))
    embeddings = embeddings.select(
        cast_id("vec_id"), prevent_inlining(quantised).alias("x")
    )
    centre = Centre.of(embeddings, "x")
    result = whiten(
        embeddings.withColumn("deviation", _scaled_deviation("x", centre)),
        num_components,
        "x",
        centre,
    )
    variance_ratios = lit(result.whitening.explained.tolist()).cast("array<double>")
    return result.rows.select("vec_id", "deviation", posexplode("x")).select(
        "vec_id",
        *alias_columns(
            component=col("pos") + 1,
            n=lit(centre.count).cast("bigint"),
            deviation="deviation",
            whitened="col",
        ),
        *alias_columns(
            explained=get(variance_ratios, "pos"),
            identity_error=lit(result.identity_error()),
        ),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its cluster, and whether it is the representative."""
    return find_embedding_components(read_table(spark, folder, "embeddings"))


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from every other source in its language, and its most overrepresented terms."""
    return compute_source_divergence(read_table(spark, folder, "documents"))


def _scaled_deviation(vector_col: str, centre: Centre) -> Column:
    def compute_scaled_diff(value: Column, total: Column) -> Column:
        return try_subtract(
            try_multiply(value.try_cast("bigint"), lit(centre.count)), total
        )

    diffs = zip_with(
        vector_col,
        lit(centre.sums.tolist()).try_cast("array<bigint>"),
        compute_scaled_diff,
    )
    return aggregate(
        diffs, lit(0).cast("bigint"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    entries = transform(
        spans,
        lambda span: concat_ws(":", *(span[name].cast("string") for name in fields)),
    )
    return array_join(entries, ",")


def _sum_interval_lengths(intervals_col: str) -> Column:
    return aggregate(
        intervals_col, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )
