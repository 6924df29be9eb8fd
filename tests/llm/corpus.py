"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ba",
    "den",
    "fi",
    "gor",
    "hu",
    "ka",
    "lem",
    "mi",
    "nor",
    "pa",
    "que",
    "ra",
    "sol",
    "ti",
    "vé",
    "zu",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    " ÀB\xa0c  D\x00e\tF\u2003g \x1f 🙂 h\n\n",
    "x" * 70_000,
    "echo " * 3_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no n-grams of several words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return create_docs_df(spark, list(enumerate(texts)))


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
