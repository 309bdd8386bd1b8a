"""Removal of repeated runs of lines by content-defined chunking, in built-in functions only.

A text is cut where a rolling hash of its lines has a local minimum. A cut thus depends on the lines
next to it alone, and a run of lines is cut alike wherever it stands. Only hashes are shuffled to
find the chunks that may repeat; those are then compared byte for byte. Both steps are aggregations
that combine on the map side, so a chunk in every third document is no hot key.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickcast.llm.joins import (
    ROW_KEY,
    select_with_row_key,
    row_hash,
    left_join_on_row_key,
)
from wickcast.llm.text import WHITE_SPACE, index_range, let, null_to_empty

# A line break before a line with a word. Blank lines stay with the line above them.
_LINE_BREAK = rf"\n(?=[\x20\x09\x0B-\x0D]*+[^{WHITE_SPACE}])"


def line_chunks(text: Column, min_lines: int = 2, hash_lines: int = 2) -> Column:
    """The text as chunks of at least ``min_lines`` lines; none if it has fewer lines.

    Joined by line breaks, the chunks are the text. The rolling hash covers ``hash_lines`` lines,
    and a chunk has ``2 * min_lines - 1`` lines on average.
    """
    if min_lines < 2 or not 1 <= hash_lines < 64:
        raise ValueError("a chunk needs two lines or more, and the hash covers 1 to 63")

    def rolling(hashes: Column) -> Column:
        def ending_at(value: Column, at: Column) -> Column:
            for back in range(1, hash_lines):
                earlier = F.coalesce(F.get(hashes, at - back), F.lit(0))
                rotated = F.shiftleft(earlier, back).bitwiseOR(
                    F.shiftrightunsigned(earlier, 64 - back)
                )
                value = value.bitwiseXOR(rotated)
            return value

        return F.transform(hashes, ending_at)

    def starts(rolled: Column) -> Column:
        def opens_chunk(line: Column) -> Column:
            steps = [step for step in range(1 - min_lines, min_lines) if step]
            lowest = [
                F.get(rolled, line - 1) < F.get(rolled, line - 1 + step)
                for step in steps
            ]
            leaves_room = line.between(min_lines, F.size(rolled) - min_lines)
            return (line == 0) | reduce(and_, lowest, leaves_room)

        return F.filter(index_range(F.size(rolled)), opens_chunk)

    def chunks(lines: Column) -> Column:
        def cut(firsts: Column) -> Column:
            def chunk(first: Column, at: Column) -> Column:
                end = F.coalesce(F.get(firsts, at + 1), F.size(lines))
                return F.concat_ws("\n", F.slice(lines, first + 1, end - first))

            return F.transform(firsts, chunk)

        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        found = let(let(let(hashes, rolling), starts), cut)
        return F.when(F.size(lines) >= min_lines, found).otherwise(F.array())

    return let(F.split(null_to_empty(text), _LINE_BREAK), chunks)


def remove_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    hash_lines: int = 2,
    count_as: str = "removed_chunks",
) -> DataFrame:
    """Every row of ``docs``, its ``text`` less the chunks seen before, and the count of those.

    Of equal chunks the first stays: by ``doc_id``, NULL last, then by place in the text. A text
    that loses all its chunks becomes empty. NULL, empty and one-line texts are left as they are,
    and long ones are chunked whole. Identical rows are one document and get the same result; rows
    that share only their id are separate documents. Other columns pass through, except that one
    named as ``count_as`` is replaced. An empty table gives an empty one.
    """

    def chunks_of(text: str) -> Column:
        return line_chunks(F.col(text), min_lines, hash_lines)

    unique = _find_unique_chunks(docs, chunks_of("text"))
    first = _find_first_occurrences(docs, unique, chunks_of("doc.text"))
    staying = F.sort_array(
        F.concat(_positions_or_empty("unique"), _positions_or_empty("first"))
    )

    def outcome(text: Column, removed: Column) -> Column:
        return F.struct(text.alias("text"), removed.cast("long").alias("removed"))

    def rebuilt(chunks: Column) -> Column:
        text = F.concat_ws("\n", F.transform(staying, lambda place: chunks[place]))
        text = F.when(F.size(chunks) == 0, F.col("doc.text")).otherwise(text)
        return outcome(text, F.size(chunks) - F.size(staying))

    is_whole = F.size(staying) == F.coalesce("unique.chunks", "first.chunks")
    result = F.when(is_whole, outcome(F.col("doc.text"), F.lit(0))).otherwise(
        let(chunks_of("doc.text"), rebuilt)
    )
    updated = (
        F.col("row")
        .withField("text", F.col("result.text"))
        .withField(count_as, F.col("result.removed"))
    )
    return (
        left_join_on_row_key(docs, unique=unique, first=first)
        .select(
            F.struct("doc.*").alias("row"), F.explode(F.array(result)).alias("result")
        )
        .select(updated.alias("row"))
        .select("row.*")
    )


def _find_unique_chunks(docs: DataFrame, chunks: Column) -> DataFrame:
    """The chunks whose hash occurs once in the corpus, by document."""
    hashed = let(
        chunks,
        lambda own: F.transform(
            own, lambda chunk, place: _occurrence_struct(F.xxhash64(chunk), place, own)
        ),
    )
    return _group_by_document(
        select_with_row_key(docs, F.inline(hashed))
        .groupBy("content")
        .agg(
            F.count("*").alias("n"),
            *(F.min(c).alias(c) for c in (*ROW_KEY, "place", "chunks")),
        )
        .filter("n = 1")
    )


def _find_first_occurrences(
    docs: DataFrame, unique: DataFrame, chunks: Column
) -> DataFrame:
    """Of all other chunks, the first with each sequence of bytes, by document."""
    suspects = let(
        chunks,
        lambda own: F.transform(
            F.array_except(index_range(F.size(own)), _positions_or_empty("unique")),
            lambda place: _occurrence_struct(own[place], place, own),
        ),
    )
    position = F.struct(F.isnull("doc_id"), "doc_id", "row_hash", "place", "chunks")
    return _group_by_document(
        left_join_on_row_key(docs, unique=unique)
        .filter("unique.chunks IS NULL OR size(unique.places) < unique.chunks")
        .select(
            row_hash(docs, "doc.").alias("row_hash"),
            "doc.doc_id",
            suspects.alias("suspects"),
        )
        .select(*ROW_KEY, F.inline_outer("suspects"))
        .filter("content IS NOT NULL")
        .groupBy(F.xxhash64("content"), "content")
        .agg(F.min(position).alias("position"))
        .select("position.*")
    )


def _occurrence_struct(content: Column, place: Column, chunks: Column) -> Column:
    return F.struct(
        content.alias("content"), place.alias("place"), F.size(chunks).alias("chunks")
    )


def _group_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*ROW_KEY).agg(
        F.collect_list("place").alias("places"), F.max("chunks").alias("chunks")
    )


def _positions_or_empty(table: str) -> Column:
    return F.coalesce(f"{table}.places", F.array())
