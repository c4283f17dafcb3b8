"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steplens.llm.tables import SCHEMAS
from tests.support import assert_rows

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n\n",
    "x",
    "1 2 3",
    "\x00",
    "a\u00a0b\u2028c\x1cd",
    "İß 😀 é\u0301 日本語。",
    "a\x0bb\x0cc",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0, repartitioned by ``doc_id``."""
    return table(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        partitions, "doc_id"
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[key])


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, alphabet: str = "aeioubdklmnrst"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_prose(
    rng: random.Random, num_sentences: int, alphabet: str = "aeioubdklmnrst"
) -> str:
    sentences = (
        " ".join(random_words(rng, rng.randint(4, 14), alphabet)).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def write_dataset(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    for name, rows in tables.items():
        table(spark, SCHEMAS[name], rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
