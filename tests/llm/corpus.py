"""Small test corpora. All text is synthetic, generated from invented syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

SYLLABLES = {
    "aa": "ta ri mo ken sul va do ri".split(),
    "bb": "ück sch ein ber tz ö ga do".split(),
    "cc": "ção ñe lu é pra que ta mo".split(),
}
DOCUMENTS = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "block bucket score title license findings replaced kept spans start end size group row_key n_words held_out"
    " lang_pred component_id stratum limits doc first place sequence_id a.b"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose column name collisions in the operators."""
    return table(spark, rows, schema).select(
        "*", *[F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS]
    )


def has_no_python_operators(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(operator in plan for operator in ("Python", "InArrow", "InPandas"))
