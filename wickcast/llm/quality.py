"""Quality filters with per-language and per-source thresholds, using only built-in functions.

Long words are normal in German, and symbols are normal in source code. One pass computes metrics
for every text, quantile sketches estimate each group's quartiles, and only extreme outliers are
rejected. Unlike a percentile cutoff, this drops nothing from a clean group.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.llm.joins import ROW_KEY, select_with_row_key, left_join_on_row_key
from wickcast.llm.text import (
    WHITE_SPACE,
    WORD_PATTERN,
    count_matches,
    index_range,
    let,
    null_to_empty,
    extract_words,
)
from wickcast.session import broadcast_if_small, materialize

# Base rules, applied to every group.
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Sketch buckets grow by this factor, so quantiles have at most 1% relative error
# (Masson et al., "DDSketch", 2019). Values below the floor share one bucket.
_BUCKET_GROWTH_FACTOR = 1.02
_SKETCH_FLOOR = 1e-6
_GROUP_KEY = ("lang", "source")


class QualityRule(NamedTuple):
    """A threshold rule on the ratio of two counts from ``compute_quality_metrics``.

    ``least_spread`` is a floor on the interquartile range (IQR). For example, most texts contain
    no symbols, and without a floor a single symbol would make a text an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.75, has_lower_limit=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.1),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.08),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the metrics, ``base_failed``, ``broken_rules`` and ``kept`` for each row of ``docs``.

    A rule fails when its value is more than ``iqr_multiplier`` IQRs outside the quartiles for the
    document's language and source; values on the threshold pass. Groups with fewer than
    ``min_group_size`` documents fall back to language-level quartiles, then corpus-level ones.

    NULL or empty texts have no words and fail the base rules. A NULL language or source is a
    regular group key, and rows with a NULL id are evaluated normally. Texts are never truncated.
    Duplicate rows are each counted and get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    metrics = materialize(compute_quality_metrics(docs))
    thresholds = materialize(
        compute_group_thresholds(
            build_quantile_sketch(metrics, rules), rules, iqr_multiplier, min_group_size
        )
    )
    thresholds = broadcast_if_small(thresholds, row_weight=len(rules))
    violations = [
        F.when(~rule.value.between(bounds["low"], bounds["high"]), rule.name)
        for rule in rules
        for bounds in [F.col("limits")[rule.name]]
    ]
    return (
        _join_groups(metrics, thresholds, _GROUP_KEY)
        .withColumn("broken_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("limits")
    )


def filter_passing_documents(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that passed ``evaluate_quality(docs)``, unchanged."""
    rejected = quality_results.filter(~F.col("kept")).select(*ROW_KEY).distinct()
    return (
        left_join_on_row_key(docs, rejected=rejected)
        .filter("rejected.row_hash IS NULL")
        .select("doc.*")
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules and flag rows that fail the base rules."""
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Strip a-z and spaces first: they make up most of a text and no pattern below matches them.
    stripped = F.regexp_replace("text", "[a-z ]+", "").alias("rest")
    parsed = select_with_row_key(
        docs,
        *_GROUP_KEY,
        stripped,
        extract_words("text").alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("rest", "[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": count_matches("rest", r"\p{Lu}"),
        "n_non_letters": count_matches("rest", rf"[^\p{{L}}{WHITE_SPACE}\p{{M}}]"),
    }
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return parsed.select(
        *ROW_KEY,
        *_GROUP_KEY,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", F.expr(base_failed))


def build_quantile_sketch(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the ``documents`` in each value ``bucket``, per language, source and rule.

    Sketches can be merged with a union, losslessly and in any order, so sketches from separate
    crawls can be stored and passed to ``compute_group_thresholds`` together.
    """
    values = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), rule.value))
    )
    bucket = F.round(
        F.log(F.greatest("value", F.lit(_SKETCH_FLOOR)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    ).cast("int")
    return (
        metrics.select(*_GROUP_KEY, F.explode(values).alias("rule", "value"))
        .filter("value IS NOT NULL")
        .groupBy(*_GROUP_KEY, "rule", bucket.alias("bucket"))
        .agg(F.count("*").alias("documents"))
    )


def quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys`` and estimate each group's ``quartiles``."""

    def quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            updated = entry.withField(
                "documents", acc["documents"] + entry["documents"]
            )
            is_below_rank = acc["documents"] < probability * F.col("documents")
            return F.when(is_below_rank, updated).otherwise(acc)

        initial = F.col("buckets")[0].withField("documents", F.lit(0).cast("long"))
        return F.pow(
            F.lit(_BUCKET_GROWTH_FACTOR),
            F.aggregate("buckets", initial, accumulate)["bucket"],
        )

    summary = F.struct(
        "documents", quantile(0.25).alias("lower"), quantile(0.75).alias("upper")
    )
    return (
        sketches.groupBy(*keys, "bucket")
        .agg(F.sum("documents").alias("documents"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "documents"))).alias(
                "buckets"
            ),
            F.sum("documents").alias("documents"),
        )
        .select(*keys, summary.alias("quartiles"))
    )


def compute_group_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    """Compute ``limits``, a map from rule to ``low`` and ``high``, per language and source."""
    group_stats = quartiles(sketches, [*_GROUP_KEY, "rule"])
    for fallback_keys in (["lang", "rule"], ["rule"]):
        fallback = quartiles(sketches, fallback_keys).withColumnRenamed(
            "quartiles", "merged"
        )
        resolved = F.expr(
            f"if(quartiles.documents >= {min_group_size}, quartiles, merged)"
        )
        group_stats = (
            _join_groups(group_stats, fallback, fallback_keys)
            .withColumn("quartiles", resolved)
            .drop("merged")
        )

    def compute_bounds(rule: QualityRule) -> Column:
        lower = F.col("quartiles.lower")
        upper = F.col("quartiles.upper")
        margin = iqr_multiplier * F.greatest(upper - lower, F.lit(rule.least_spread))
        low = lower - margin if rule.has_lower_limit else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (upper + margin).alias("high"))
        return F.when(F.col("rule") == rule.name, bounds)

    entry = F.struct("rule", F.coalesce(*map(compute_bounds, rules)))
    return group_stats.groupBy(*_GROUP_KEY).agg(
        F.map_from_entries(F.collect_list(entry)).alias("limits")
    )


def _join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"group_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(groups.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, short-circuiting to 0 if all n-gram hashes differ."""
    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                start - F.get(repeat_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(starts)
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram_entry)), find_repeat_starts),
        count_covered_words,
    )
    return F.when(has_repeats, exact_count).otherwise(0)
