"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import create_df

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "id row size group order amount base tokens words taken spans cuts text_hash vector norm "
    "floor count label fingerprint component_id a.b"
).split()


def table(ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_df([dict(zip(schema.names, row)) for row in rows], schema)


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source, lang) tuples. Trailing fields are optional."""
    return table("doc_id long, text string, source string, lang string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("kept").alias(name) for name in CLASHING_COLUMNS))


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(4)}"
    return " ".join(words)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
