"""Join helpers that handle skewed keys, NULL ids and arbitrary column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.session import get_target_parallelism

# Identifies a row even when ``doc_id`` is NULL or duplicated. Only identical rows share a key.
ROW_KEY = ("row_hash", "doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def unique_column_name(docs: DataFrame, name: str) -> str:
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def row_hash(docs: DataFrame, qualifier: str = "") -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    columns = [
        F.col(f"{qualifier}`{name.replace('`', '``')}`")
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's ``ROW_KEY`` along with the given columns."""
    return docs.select(row_hash(docs).alias("row_hash"), "doc_id", *columns)


def left_join_on_row_key(docs: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Left join ``docs``, aliased as ``doc``, to each lookup table, aliased as its keyword.

    Each lookup must have at most one row per ``ROW_KEY``. All joins share one shuffle of ``docs``.
    """
    joined = docs.alias("doc")
    for name, lookup in lookups.items():
        join_condition = [
            row_hash(docs, "doc.") == F.col(f"{name}.row_hash"),
            F.col("doc.doc_id").eqNullSafe(F.col(f"{name}.doc_id")),
        ]
        joined = joined.join(lookup.alias(name), join_condition, "left")
    return joined


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting keys to spread skew across tasks.

    Lookup rows are replicated only for the salts their key uses, so rare keys add no overhead.
    """
    salted = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_target_parallelism(df.sparkSession))),
    )
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")
