"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta", "na", "mi", "ru"],
    "öl": ["öl", "sch", "ung", "ber", "heit", "ge", "zu"],
    "ру": ["ру", "ски", "на", "до", "ли", "ще", "во"],
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row copy label weight place score kept rule fingerprint component_id leader size start "
    "length offset block stream words tokens tags matches count task id vector shard chat part"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


# Covers nulls in every column, empty and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None, "ka", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\r\n\x0b\x0c", "ka", None, 6),
    (4, "12 34 !? <>", None, None, None),
    (5, "ONE", "ka", "books", 3),
    (6, "İß x y \x1c\x85 é \U0001f600\U0001d467\x00 <|endoftext|>  z ", "öl", "", 1),
    (7, generate_text(7, 70_000), "ka", "books", None),
    (8, generate_text(8, 40), "ka", "web", None),
    (8, generate_text(8, 40), "ka", "web", None),
    (8, generate_text(9, 40), "ka", "web", None),
    (-9, generate_text(8, 40), "ka", "books", None),
    (None, generate_text(10, 40), "ka", "web", None),
    (None, generate_text(11, 40, "ру"), "ру", "web", None),
    (2**62, "x" * 20_000, "ka", "web", None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def run_duckdb_query(query: str, **tables: DataFrame | Path):
    """Run a DuckDB query over the given tables and return the result as an Arrow table."""
    with duckdb.connect() as db:
        for name, table in tables.items():
            is_file = isinstance(table, Path)
            db.register(
                name, db.read_parquet(str(table)) if is_file else table.toArrow()
            )
        return db.sql(query).to_arrow_table()
