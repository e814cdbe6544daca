"""Synthetic texts and small tables for testing the corpus operators."""

import os
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from findaid.llm.tables import SCHEMAS
from findaid.sources.tables import table_path

WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ba", "ke", "li", "no", "ru", "sé", "ta", "vi", "zo"], repeat=3
    )
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two  spaces,\ttabs\r\nand\x0b\x0cfeeds ",
    "Ünï cödé é ́x ΣΑΣ İ ß 日本語のテキスト 😀𝒳 no break \x85\x1c \x00",
    "it's <|endoftext|> <s> <0x41> 12345 ▁marker▁ ﻿�",
]


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate randomly punctuated text from synthetic words."""
    words = rng.choices(WORDS, k=num_words)
    return " ".join(word + rng.choice([".", ",", *[""] * 10]) for word in words)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`. Omitted trailing columns are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
