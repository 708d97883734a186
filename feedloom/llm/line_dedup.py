"""Remove passages that repeat across documents, found as windows of three consecutive lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
LINE_WORDS = 16
# Words on each side that decide whether a long line is cut before a word. With three, pieces have
# seven words on average, so that a passage of 50 words nearly always holds three whole ones.
NEAR = 3


def _hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\n\v\f\r")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _next(starts: Column, i: Column, size: Column) -> Column:
    return F.coalesce(F.get(starts, i + 1), size)


def _cut(words: Column) -> Column:
    """The words of a long line, joined to pieces that start at a word whose hash is the least among
    its neighbours. A piece of over ``LINE_WORDS`` words is cut again, counted from its start."""
    size = F.size(words)

    def starts(hashes: Column) -> Column:
        def least(i: Column) -> Column:
            own = F.get(hashes, i)
            sides = [own < F.get(hashes, i - k) for k in range(1, NEAR + 1)] + [own <= F.get(hashes, i + k) for k in range(1, NEAR + 1)]
            return reduce(and_, sides)

        return F.concat(F.array(F.lit(0)), F.filter(F.sequence(F.lit(NEAR), size - NEAR - 1), least))

    short = lambda s: F.flatten(F.transform(s, lambda a, i: F.sequence(a, _next(s, i, size) - 1, F.lit(LINE_WORDS))))
    join = lambda s: F.transform(s, lambda a, i: F.array_join(F.slice(words, a + 1, _next(s, i, size) - a), ""))
    return _once(_once(_once(F.transform(words, lambda w: F.xxhash64(w)), starts), short), join)


def lines_of(text: str) -> Column:
    """The text cut into lines; joined again they give the text.

    A line of over ``LINE_WORDS`` words counts as several, so that one long paragraph is a passage
    too. The words around a place decide whether it is cut there, so equal passages are cut alike
    wherever they stand in a line. Blank lines belong to the line after them.
    """
    lines = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"\s*+\S[^\n]*+\n?|\s++"), F.lit(0))
    words = lambda line: F.regexp_extract_all(line, F.lit(r"\s*+\S++\s*+"), F.lit(0))
    return F.flatten(F.transform(lines, lambda line: _once(words(line), lambda w: F.when(F.size(w) > LINE_WORDS, _cut(w)).otherwise(F.array(line)))))


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without later occurrences of any three consecutive lines, and ``removed_lines``.

    The first occurrence, by key and place in the text, stays. Overlapping windows merge, so a
    passage goes as a whole. Lines are compared without white space around them. Texts of fewer
    than three lines stay as they are, null stays null, and a text of which nothing is left becomes
    empty. ``removed_lines`` counts a long line once for every ``LINE_WORDS`` words that went. Rows with
    the same key and text count as one document and are cut alike; a null key sorts first. An input column named ``removed_lines`` is replaced.
    """
    row = F.xxhash64(key, text)
    hashes = F.transform(lines_of("__text"), _hash)
    hashed_windows = F.expr(f"transform(slice(h, 1, greatest(size(h) - {WINDOW - 1}, 0)), (x, i) -> xxhash64(x, h[i + 1], h[i + 2]))")
    source = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"), row.alias("__row"))
    windows = source.select("__key", "__row", hashes.alias("h")).select("__key", "__row", F.posexplode(hashed_windows).alias("place", "window"))
    windows = windows.repartition("window")  # one shuffle serves both uses, so texts are cut once
    place = F.struct("__key", "__row", "place")
    repeated = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(repeated, "window").where(place != F.col("first"))
    covered = later.groupBy("__row").agg(F.collect_set("place").alias("__places"))
    line_numbers = F.expr(f"array_distinct(flatten(transform(__places, p -> sequence(p, p + {WINDOW - 1}))))")
    cut = docs.withColumn("__row", row).join(covered, "__row", "left")
    short_line = rf"\s*+(?:\S++[^\S\n]*+){{1,{LINE_WORDS}}}+\n?|\s++"

    def split(found: Column) -> Column:
        """The text that stays and the lines that go. ``found`` is bound, so the text is cut once."""
        lines, gone = found["lines"], found["gone"]
        pick = lambda numbers: F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "")
        kept = pick(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone))
        return F.struct(kept.alias("text"), F.regexp_count(pick(F.array_sort(gone)), F.lit(short_line)).alias("removed"))

    found = F.struct(lines_of(text).alias("lines"), line_numbers.alias("gone"))
    return (
        cut.withColumn("__cut", F.when(F.col("__places").isNotNull(), _once(found, split)))
        .withColumn(text, F.when(F.col("__cut").isNull(), F.col(text)).otherwise(F.col("__cut.text")))
        .withColumn("removed_lines", F.coalesce("__cut.removed", F.lit(0)))
        .select(*[f"`{c}`" for c in docs.columns if c.lower() != "removed_lines"], "removed_lines")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs)
