"""Builders for small test corpora. All texts are synthetic."""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns or look like nested field paths.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "bucket",
        "row",
        "row_key",
        "place",
        "size",
        "score",
        "content",
        "kept",
        "draw",
    ),
    *(
        "left",
        "taken",
        "held_out",
        "owner",
        "positions",
        "length",
        "sequence_id",
        "spans",
        "good",
    ),
    *("row.text", "text.raw"),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").translate(_ASCII_LOWERCASE_TABLE))


def random_text(seed: object, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents(texts: list[str | None], **extra_fields: str) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **extra_fields}
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows covering nulls in each column, blank and huge texts, and duplicate rows and ids."""
    duplicate_row = {
        "doc_id": -7,
        "text": random_text("twice", 60),
        "lang": "xx",
        "source": "b",
    }
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "É é \x1c 𝔸\x00 航\n",
        "x" * 1_200_000,
    ]
    return [
        *({"doc_id": -100 - index, "text": text} for index, text in enumerate(texts)),
        duplicate_row,
        duplicate_row,
        {"doc_id": -7, "text": random_text("same id", 50), "source": "b"},
        {"doc_id": None, "text": random_text("no id", 70), "source": "É"},
        {"doc_id": None, "text": duplicate_row["text"], "source": "a"},
        {"doc_id": None, "text": None},
        {
            "doc_id": 2**63 - 1,
            "text": random_text("long", 40_000).replace("1 ", "1\n"),
            "source": "a",
        },
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that every operator must ignore."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(3)
    return df.withColumns(
        {name: create_map(lit(1), lit(2)) for name in CONFLICTING_COLUMNS}
    )


def make_invalid_utf8_documents(spark: SparkSession) -> DataFrame:
    """Create two documents whose text is deliberately invalid UTF-8."""
    rows = [(0, b"ab \xff cd\xc3", "xx"), (1, b"\x80", "xx")]
    binary_df = spark.createDataFrame(rows, "doc_id long, text binary, lang string")
    return binary_df.withColumn("text", col("text").cast("string"))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
