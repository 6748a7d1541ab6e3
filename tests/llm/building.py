"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "42 !?",
    "\U0001f9ff \ufeff\x00 é\u0301",
    "same text twice",
    "same text twice",
]
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def build_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one whose name requires quoting."""
    return df.withColumns(
        {name: F.lit("theirs") for name in (*column_names, "odd.name")}
    )


def words(
    rng: random.Random, count: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, word_count: int, syllables: list[str] = _SYLLABLES
) -> str:
    return " ".join(words(rng, word_count, syllables))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).toArrow().to_pylist(), key=_doc_id_sort_key
        )
    ]


def _doc_id_sort_key(row: dict) -> int:
    return -1 if row["doc_id"] is None else row["doc_id"]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
