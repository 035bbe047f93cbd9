"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import comparison

DOC_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ne su ta ri po ve da gu shi an el or".split()


def generate_text(
    seed: object, words: int = 100, syllables: Iterable[str] = _SYLLABLES
) -> str:
    rng = Random(str(seed))
    syllable_pool = list(syllables)
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, tag: object = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOC_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def collect_column_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[key])]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    ctes = (
        f"{name} AS (SELECT * FROM '{data_dir}/{name}.parquet')"
        for name in ("documents", "embeddings")
    )
    comparison.assert_matches_sql(
        result, f"WITH {', '.join(ctes)} SELECT * FROM ({sql})", data_dir
    )
