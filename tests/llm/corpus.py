"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One\ttwo\n",
    "a b c\x1cd",
    "\0 \0",
    "😀 é 中",
    "12 !",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "start",
    "spans",
    "size",
    "score",
    "n_words",
    "kept",
    "position",
    "offset",
    "count",
    "a.b",
)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def create_dirty_documents(spark: SparkSession, texts: dict) -> DataFrame:
    """Create documents with conflicting columns, a duplicate row, a duplicate id with null text, and a null id."""
    doc_id, text = next((doc_id, text) for doc_id, text in texts.items() if text)
    rows = [*texts.items(), (doc_id, text), (doc_id, None), (None, text)]
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def generate_text(seed: int, num_words: int, vocabulary: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_texts_with_duplicates() -> dict[int, str | None]:
    """Generate duplicates, a passage shared by a third of the texts, internal repeats, a long text and edge cases."""
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    texts = [
        *(
            f"{generate_text(seed, seed % 50)} {passage} é{generate_text(-seed, seed % 7)}"
            for seed in range(100, 130)
        ),
        *[generate_text(3, 80)] * 12,
        *(generate_text(seed, 70, vocabulary=2) for seed in range(20)),
        *(
            "ab " * 200,
            "ab " * 30,
            "x" * 300,
            "x" * 50,
            "x" * 49,
            f"{generate_text(4, 35)} . {generate_text(4, 35)}",
        ),
        *(
            f"{generate_text(5, 34)} a",
            f"{generate_text(5, 34)} b",
            passage.replace(" ", " \n"),
            passage.upper(),
        ),
        *(long_text, long_text[-400:], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS),
    ]
    ids = random.Random(0).sample(range(-100, 100), len(texts))
    return {doc_id * 2**40: text for doc_id, text in zip(ids, texts)}


def read_source_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
