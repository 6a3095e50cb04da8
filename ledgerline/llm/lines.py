"""Finds lines that repeat across a corpus, also with a few characters changed.

Two lines within ``k`` edits agree on one of ``k + 1`` segments, up to a small shift.  Lines of
about the same length are cut at the same places, so each is filed under a few segments only.
What meets is verified by following the edits from one common run of characters to the next.

All lines of a segment first meet only its smallest line; after these links are grouped, just
the pairs that lie in different groups are compared.  So groups of many like lines are joined
without listing all their pairs.  Everything is built from DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import read_table
from .base import stored

#: A changed date or counter, or two typing errors.
EDITS = 2
#: Shorter lines repeat only if they are equal.
SHORTEST = 20
#: Numbers of 64 bits that mark the lines which meet others; so the broadcast table stays bounded.
MARKS = 1 << 20


def cuts(length: Column, edits: int) -> tuple[Column, Column]:
    """Lengths by which a line is cut: its own and that of slightly shorter lines, both rounded down by an eighth at most."""

    def rounded(n: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), F.greatest(F.lit((edits - 1).bit_length()), F.length(F.bin(n)) - 4))
        return (n - n % step).cast("int")

    return rounded(length), rounded(length - edits)


def segment_keys(line: Column, length: Column, cut: Column, lower: Column, edits: int) -> Column:
    """Hashes of the segments under which a line is filed; lines within ``edits`` edits share one.

    Of the segments of one of two like lines, some segment ``k`` has no edit, ``k`` edits before it
    and ``edits - k`` after it at most.  The first half is measured from the start of the line, the
    rest from its end.  Taking a segment at ``n + 1`` places makes up for shifts of up to ``n``.
    """

    def keys(size: Column) -> Column:
        found = []
        for k in range(edits + 1):
            start, end = (F.floor(size * j / (edits + 1)).cast("int") for j in (k, k + 1))
            shifts = min(k, edits - k)
            first = start if 2 * k <= edits else start + length - size
            found += [F.xxhash64(F.lit(k), size, F.substring(line, first + n + 1, end - start - shifts)) for n in range(shifts + 1)]
        return F.array(*found)

    return F.array_distinct(F.when(lower < cut, F.concat(keys(cut), keys(lower))).otherwise(keys(cut)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _common(a: Column, b: Column, i: Column, j: Column) -> Column:
    """How many characters agree from place ``i`` of one text and ``j`` of the other on, by halving."""

    def halved(most: Column) -> Column:
        def longer(n: Column, power: Column) -> Column:
            size = F.call_function("shiftleft", F.lit(1), power)
            return F.when((n + size <= most) & (F.substring(a, i + n + 1, size) == F.substring(b, j + n + 1, size)), n + size).otherwise(n)

        return F.aggregate(F.sequence(F.length(F.bin(most)) - 1, F.lit(0), F.lit(-1)), F.lit(0), longer)

    return _once(F.least(F.length(a) - i, F.length(b) - j), halved)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two texts are at most ``edits`` insertions, deletions or substitutions apart.

    For each shift between the texts, it keeps how far into ``a`` a number of edits can lead.
    """
    if not edits:
        return a == b
    apart = F.length(b) - F.length(a)

    def furthest(reached: Column, e: int, d: Column | int) -> Column:
        """After one more edit than ``reached``, which has the shifts ``1 - e`` to ``e - 1``."""
        at = lambda shift: F.when((shift >= 0) & (shift <= 2 * e - 2), F.get(reached, shift))
        d = F.lit(d) if isinstance(d, int) else d
        return F.least(F.length(a), F.length(b) - d, F.greatest(at(d + e - 1) + 1, at(d + e - 2), at(d + e) + 1))

    def follow(reached: Column, e: int) -> Column:
        if e == edits:
            return _once(furthest(reached, e, apart), lambda i: F.substring(a, i + 1, F.length(a)) == F.substring(b, i + apart + 1, F.length(b)))
        slide = lambda d: _once(furthest(reached, e, d), lambda i: i + _common(a, b, i, i + d))
        return _once(F.array(*map(slide, range(-e, e + 1))), lambda r: follow(r, e + 1))

    return F.when(F.abs(apart) <= edits, _once(F.array(_common(a, b, F.lit(0), F.lit(0))), lambda r: follow(r, 1))).otherwise(False)


def _letters(line: Column) -> Column:
    """Which characters occur an odd number of times; one edit changes two of the bits at most."""
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda s, c: s.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))


def _occurrences(documents: DataFrame) -> DataFrame:
    lines = documents.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", F.when(F.trim("line") != "", F.col("line")).alias("line"))


def line_groups(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """``(id, component)`` for the hashes of lines that join a group under a smaller hash."""
    lines = _occurrences(documents).where(F.length("line") >= SHORTEST)
    lines = lines.groupBy(F.xxhash64("line").alias("id")).agg(F.first("line").alias("line"))
    # Written with their lengths: the keys below use them many times.
    cut, lower = cuts(F.length("line"), edits)
    lines = stored(lines.select("id", "line", F.length("line").alias("length"), cut.alias("cut"), lower.alias("lower")), "distinct-lines", "zstd")
    keys = segment_keys(*map(F.col, ("line", "length", "cut", "lower")), edits)
    entries = lines.select("id", F.explode(keys).alias("key"))
    key = Window.partitionBy("key")
    entries = entries.select("*", F.min("id").over(key).alias("first"), F.max("id").over(key).alias("last"))
    entries = stored(entries.where("first != last").drop("last"), "line-segments")

    # Few lines meet others.  Marks for their ids are broadcast, so that the other texts are never shuffled again.
    ids = stored(entries.select("id").distinct(), "met-lines")
    word, bit = F.col("id").bitwiseAND(F.lit(MARKS - 1)), F.shiftrightunsigned("id", 58)
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))).alias("bits"))
    marks = stored(marks, "met-marks")
    marked = F.call_function("getbit", F.col("bits"), bit.cast("int")) == 1
    texts = lines.join(F.broadcast(marks), word == F.col("word")).where(marked).join(ids, "id")  # a semi-join would be moved below the marks
    texts = stored(texts.select("id", "line", "length", _letters(F.col("line")).alias("letters")), "line-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        a = texts.select(F.col("id").alias("a"), F.col("line").alias("x"), F.col("letters").alias("lx"))
        b = texts.select(F.col("id").alias("b"), F.col("line").alias("y"), F.col("letters").alias("ly"))
        close = F.bit_count(F.col("lx").bitwiseXOR(F.col("ly"))) <= 2 * edits
        both = pairs.join(a, "a").join(b, "b").where(close & (F.abs(F.length("x") - F.length("y")) <= edits))
        return stored(both.where(within_edits(F.col("x"), F.col("y"), edits)).select("a", "b"), "line-links")

    links = verified(entries.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    groups = connected_components(links)
    placed = entries.join(groups, "id", "left").join(texts.select("id", "length", "letters"), "id")
    placed = placed.select("id", "key", "length", "letters", F.coalesce("component", "id").alias("group"))
    left = placed.select("key", F.col("id").alias("a"), F.col("group").alias("ga"), F.col("length").alias("na"), F.col("letters").alias("la"))
    right = placed.select("key", F.col("id").alias("b"), F.col("group").alias("gb"), F.col("length").alias("nb"), F.col("letters").alias("lb"))
    apart = (left.key == right.key) & (F.col("ga") < F.col("gb")) & (F.abs(F.col("na") - F.col("nb")) <= edits) & (F.bit_count(F.col("la").bitwiseXOR(F.col("lb"))) <= 2 * edits)
    return connected_components(links.unionByName(verified(left.join(right, apart).select("a", "b").distinct())))


def repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """Per ``doc_id``: its lines that aren't blank, and the numbers (from 0) of those to remove.

    Of each group of like lines the first by ``doc_id`` and line number stays.  Null and blank
    texts have no lines.  Rows that share a ``doc_id`` make one row.
    """
    lines = _occurrences(documents).select("doc_id", "line_no", F.when(F.col("line").isNotNull(), F.xxhash64("line")).alias("id"))
    lines = lines.join(line_groups(documents, edits), "id", "left").select("doc_id", "line_no", F.coalesce("component", "id").alias("group"))
    lines = stored(lines, "line-places")
    first = lines.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    lines = lines.join(first.where("n > 1").drop("n"), "group", "left")
    again = F.col("first").isNotNull() & ~F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))
    return lines.groupBy("doc_id").agg(
        F.count_distinct(F.when(F.col("group").isNotNull(), F.col("line_no"))).alias("n_lines"),
        F.array_sort(F.collect_set(F.when(again, F.col("line_no")))).alias("repeated"),
    )


def repeated_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_lines(read_table(spark, folder, "documents"))
