"""Synthetic text in artificial languages, and edge-case rows that every operator must handle."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df
from tierhouse.llm.queries import load_reference_sql

COLUMNS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = {
    "aa": "th er in an he on st ing ed ly wh ou".split(),
    "bb": "sch ei ge ver ung ach zu pf keit ö ü tz".split(),
    "cc": "ción ñ as os ue ra ll ado ez mi ja co".split(),
}
BLANK_TEXTS = [None, "", " \t\n"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "12 .",
    "\x00",
    "a\u00a0b \U0001f600 ẞİ 中文",
    "a b c d",
    "a" * 5_000,
]


def words(rng: Random, num_words: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, num_words, language), separators)
    ).strip()


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0, spread over three partitions."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(["row", "count", *column_names], F.lit("mine")))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def write_tables(output_dir: Path, **tables) -> str:
    for name, schema in COLUMNS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_reference_sql(sf_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_reference_sql(query_name)).to_arrow_table()
