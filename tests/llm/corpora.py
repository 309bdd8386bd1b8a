"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "xa": "ta ri mo ken su la vi dor".split(),
    "xb": "sch ün ge ber ach pf ö keit".split(),
    "xc": "ж ка ны по ст ю ле бр".split(),
}
# Names that the operators use for their internal columns and tables.
CONFLICTING_COLUMNS = (
    "doc row result unique first plan chosen rejected row_hash size rows node salt value name words"
    " lines places limits kept copies count lot rank cut seed start place length a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(count: int, seed: int | str, lang: str = "xa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(num_words: int, seed: int | str, lang: str = "xa") -> str:
    return " ".join(generate_words(num_words, seed, lang))


def generate_lines(count: int, seed: int | str) -> list[str]:
    return [generate_text(8, f"{seed}/{line}") for line in range(count)]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Omitted columns are NULL."""
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("tags"))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
