"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row doc_key score toxic size shard slot group start end length lot hash term position spans digest part tie"
    " fingerprint label repeats host blocks offset signatures _block"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(
        "the" if rng.random() < 0.2 else f"w{rng.randrange(vocab_size)}x"
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, a very long text and word, duplicate rows and IDs, and extreme IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "ÉCOLE École école İstanbul 😀 “quoted” naïve text 日本語\x00end"),
        (6, generate_text(6, 30_000)),
        (7, "x" * 20_000),
        (8, generate_text(8, 40)),
        (8, generate_text(8, 40)),
        (9, generate_text(8, 40)),
        (9, generate_text(9, 40)),
        (None, generate_text(9, 40)),
        (None, generate_text(10, 40)),
        (None, None),
        (-(2**63), generate_text(11, 40)),
        (2**63 - 1, generate_text(11, 40)),
    ]


def to_arrow_table(rows: list[tuple], id_column: str = "doc_id") -> pa.Table:
    ids, texts = zip(*rows) if rows else ((), ())
    return pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(spark, rows: list[tuple], id_column: str = "doc_id") -> DataFrame:
    """Build a multi-partition DataFrame from ``(id, text)`` rows, with extra columns to test name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(to_arrow_table(rows, id_column)).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        **dict.fromkeys(CLASHING_NAMES, lit("extra")),
        "odd.name": create_map(lit(1), lit(2)),
    }
    return df.withColumns(extra_columns)


def read_rows(directory: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(directory, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, converting nested arrays and structs to tuples."""
    return to_multiset(df.select(*columns).collect())


def to_multiset(rows: Iterable) -> Counter:
    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))


def reference_component_ids(ids: list, is_linked) -> list:
    """Return the smallest non-null ID in each row's connected component, with edges defined by ``is_linked``."""
    components = list(range(len(ids)))
    for j in range(len(ids)):
        for i in range(j):
            if components[i] != components[j] and is_linked(i, j):
                target, source = components[i], components[j]
                components = [
                    target if component == source else component
                    for component in components
                ]
    min_ids = {}
    for component, doc_id in sorted(
        (pair for pair in zip(components, ids) if pair[1] is not None), reverse=True
    ):
        min_ids[component] = doc_id
    return [min_ids.get(component) for component in components]
