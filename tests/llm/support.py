"""Helpers for the text operator tests. All text generated here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "north": "ka ki ko ta ti to sa si nen lla aa uu".split(),
    "south": "ção re ra de lo mé ven gua bri el os pe".split(),
    "east": "да не ко ва ли ст ро ми же пр ой ет".split(),
}


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(words(rng, count, language))


def run_sql(corpus_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).fetchall()
