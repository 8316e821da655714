"""Helpers for building small test corpora. All generated words are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import executed_plan
from tritally.sources.scratch import new_scratch_path
from tritally.sources.tables import get_table_path

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "de": "sch ein ung keit ver ge ü ä lich ber".split(),
    "en": "th ing er wh ly ea st ou tion ed".split(),
    "fr": "eau é è oi que ment eux elle ç ai".split(),
    "ru": "ско вой да ни про ет жи ль ча мы".split(),
}

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """
    id doc row version key value count digest node run range kept keep_id tokens epoch block start
    weight piece pool length offset sequence_id payload page original host declared likelihood
    language accepted label content metadata keep member bands links class_id spans anchor shard
    kind entities replacements vector leaf shelf score rank _salt _token a.b x`y
""".split()


def words(count: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "en") -> str:
    return " ".join(words(count, seed, language))


def generate_garbled_text(length: int, seed: int) -> str:
    """Generate random text from characters that Unicode and ASCII rules treat differently."""
    characters = (
        "aAzZ@[`{9 \n\n\n\t\r\x0b\x0c\x00\x1c\x7f\x85\xa0\u2028\u212aİéÉ\U0001f600"
    )
    return "".join(random.Random(seed).choices(characters, k=length))


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Write the rows to two Parquet files and read them back, adding every conflicting column."""
    spark_schema, rows = StructType.fromDDL(schema), list(rows)
    path = Path(new_scratch_path(spark, "made-up").removeprefix("file:"))
    path.mkdir(parents=True)
    for part in range(2):
        records = [dict(zip(spark_schema.names, row)) for row in rows[part::2]]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)),
            path / f"{part}",
        )
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES
    )
    return (
        spark.read.schema(spark_schema)
        .parquet(str(path))
        .selectExpr("*", *extra_columns)
    )


def is_jvm_only_plan(df: DataFrame) -> bool:
    """Return whether the physical plan runs without Python workers on the executors."""
    return not any(node in executed_plan(df) for node in ("Python", "Pandas", "Arrow"))


def connect_corpus_db(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "embeddings"):
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection
