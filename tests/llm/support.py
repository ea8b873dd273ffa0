"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.runtime import create_small_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words that are very unlikely to appear elsewhere."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, unusual whitespace, and null and duplicate ids."""
    rng = random.Random(99)
    duplicate_text = random_text(rng, 30)
    null_id_text = random_text(rng, 30)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-4, "\n".join(random_text(rng, 1000) for _ in range(170))),
        (-5, "ÄRGER Ärger\xa0ärger 🙂 \x1c İ\x00x\r\nOne\u2003word\n\nend "),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-7, random_text(rng, 30)),
        (-7, random_text(rng, 30)),
        (None, null_id_text),
        (None, null_id_text),
        (None, random_text(rng, 30)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns in the `extra_schema` DDL string."""
    return create_small_df(
        spark,
        rows,
        f"doc_id long, text string{', ' * bool(extra_schema)}{extra_schema}",
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Add string columns, each containing its own name, to test for column name collisions."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))
