"""Removal of repeated line runs, by prefix doubling over line ids.

The corpus is read as one sequence of lines.  In its suffix array, positions
from which the same lines follow stand together: they form the interval of a
common prefix.  Prefix doubling finds these intervals for runs of 1, 2, 4, ...
lines: two positions share a run of twice the length when the runs at both
positions and right behind them are shared.  An interval is named by its first
position, so its name also tells where the first copy is.

A run is removed when it holds enough words and stands somewhere earlier too.
Every line of a long repeated run lies in a shortest run that just holds enough
words, counted from one end or the other, and such a run is as repeated as the
long one.  It is therefore enough to look up those short runs, each made of two
overlapping runs of a doubled length, and the union of all that have an earlier
copy is the union of the maximal repeated runs.

All steps are joins, windows within a document and minimum aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.llm.corpus import Scratch

DOCUMENT = ("doc_id", "text_key")
#: Scripts written without spaces, in which each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: One word: other characters up to white space, or 20 of them in a longer row.
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,20}}+"
#: White space that makes counting single spaces misleading.
WIDE_SPACE = ("  ", "\t", "\r", "\v", "\f")


def _words(line: Column, enough: int) -> Column:
    """Words of a line; from ``enough`` on the number may be too small, as more makes no difference."""
    trimmed = F.trim(line)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    wide = reduce(Column.__or__, (line.contains(space) for space in WIDE_SPACE))
    return F.when((trimmed != "") & ~wide & (spaces + 1 >= enough), spaces + 1).otherwise(F.regexp_count(line, F.lit(WORD)))


def _with_key(docs: DataFrame) -> DataFrame:
    """Rows that repeat a document, id and text, get the same key."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def _sequence(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """The lines that aren't blank, numbered in document order.

    ``ahead`` and ``back`` are the lengths of the shortest runs with enough
    words that start or end at a line, or null where the document is too short.
    """
    lines = _with_key(docs.select("doc_id", "text")).select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = scratch.save(lines.select(
        *DOCUMENT, "at", F.xxhash64("line").alias("line_id"), F.hash("line").alias("line_check"),
        _words(F.col("line"), min_words).alias("words")).where("words > 0"))
    within = Window.partitionBy(*DOCUMENT)
    ordered = lines.distinct().repartitionByRange(*DOCUMENT).withColumn("end", F.sum("words").over(within.orderBy("at")))
    ordered = ordered.withColumn("start", F.col("end") - F.col("words")).withColumn("total", F.sum("words").over(within))
    ahead = F.count("*").over(within.orderBy("start").rangeBetween(0, min_words - 1))
    back = F.count("*").over(within.orderBy("end").rangeBetween(1 - min_words, 0))
    ordered = ordered.select(*DOCUMENT, "at", "line_id", "line_check",
                             F.when(F.col("total") - F.col("start") >= min_words, ahead).alias("ahead"),
                             F.when(F.col("end") >= min_words, back).alias("back"))
    numbered = scratch.save(ordered.sortWithinPartitions(*DOCUMENT, "at").withColumn("pos", F.monotonically_increasing_id()))
    scratch.drop(lines)
    return numbered


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose keys occur more than once, with ``rank``, the first position of their interval."""
    intervals = rows.groupBy(*keys).agg(F.min("pos").alias("rank"), F.count("*").alias("members"))
    return rows.join(intervals.where("members > 1").drop("members"), keys)


def later_copies(docs: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """Document keys and ``at``, the number of each line (from 0) in a later copy of a run."""
    lines = _sequence(docs, min_words, scratch)
    shared = scratch.save(_named(lines, ["line_id", "line_check"]).select(*DOCUMENT, "at", "pos", "ahead", "back", "rank"))
    scratch.drop(lines)
    found = shared.where("ahead = 1 and rank < pos").select("pos")

    runs = (shared.where("ahead > 1").select("pos", F.col("ahead").alias("length"))
            .union(shared.where("back > 1").select((F.col("pos") - F.col("back") + 1).alias("pos"), F.col("back").alias("length"))))
    runs = scratch.save(runs.distinct())
    ranks, size = shared.select("pos", "rank"), 1
    while 2 * size <= min_words:
        # A run that holds enough words has at most that many lines.
        behind = ranks.select((F.col("pos") - size).alias("pos"), F.col("rank").alias("next"))
        ranks = scratch.save(_named(ranks.withColumnRenamed("rank", "here").join(behind, "pos"), ["here", "next"])
                             .select("pos", "rank"))
        size *= 2
        ends = ranks.select(F.col("pos").alias("tail"), F.col("rank").alias("tail_rank"))
        whole = (runs.where(F.col("length").between(size, 2 * size - 1)).join(ranks, "pos").withColumnRenamed("rank", "head_rank")
                 .withColumn("tail", F.col("pos") + F.col("length") - size).join(ends, "tail"))
        copies = _named(whole, ["head_rank", "tail_rank", "length"]).where("rank < pos")
        found = found.union(copies.select(F.explode(F.sequence("pos", F.col("pos") + F.col("length") - 1)).alias("pos")))
    return shared.join(found, "pos", "left_semi").select(*DOCUMENT, "at")


def remove_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """All rows and columns of ``docs`` without the later copies of repeated line runs.

    A run of one or more lines counts from ``min_words`` words on.  Words are
    separated by white space; each character of a script without spaces is one,
    and a longer row of other characters is one for every 20.  Blank lines
    neither count nor interrupt a run, and stay.  The first
    copy, by ``doc_id`` and position, is kept, also where a document repeats
    itself.  A document made of copies stays with an empty text.  Rows that
    repeat both id and text are one document and stay alike; rows with a null
    id come first in order; a null text stays null.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    copies = later_copies(docs, min_words, scratch).groupBy(*DOCUMENT).agg(F.collect_set("at").alias("removed"))
    copies = copies.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "removed")
    rows = docs.select(F.struct(*(f"`{name}`" for name in docs.columns)).alias("doc"))
    rows = rows.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("key")), "left")
    lines = F.split("doc.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return rows.select(*(text.alias(name) if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns))
