"""Remove passages that documents share: runs of equal lines with 50 words or more, and repeated chunks.

Around each line lie two windows: the shortest run of lines with 50 words that begins there, and
the shortest that ends there. The windows inside a shared run of 50 words or more cover all of
it, and each occurs wherever the run does, so repeated windows are all it takes to find such runs.

Shorter passages are found where the content says so. Each text is cut into chunks of lines: a
rolling hash covers each line and the one before, and a cut falls where it is smaller than at both
neighbours. Chunks thus have two lines or more, three on average, and text added before a
shared passage does not shift the cuts inside it.

Windows and chunks that occur more than once are compared by SHA-256, and all but the first
occurrence are removed. Blank lines do not count in comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.tables import shuffle_partitions, text_key

PASSAGE = 50  # words


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``text`` without repeated passages, ``lines`` and ``removed_lines``.

    Every run of equal lines with ``PASSAGE`` words or more is removed, and shorter ones where they
    hold a whole chunk. The first occurrence, by doc_id (null last) and then by place, stays, also
    within one document, where a passage may overlap its own copy. Null texts stay
    null; a text may end up empty. Rows that repeat an id and text are treated alike.
    """
    # Both joins below find the texts dealt out by the same key, so they are shuffled once.
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                         F.xxhash64(id_col, text_key(text_col)).alias("row_key"))
             .repartition(shuffle_partitions(docs.sparkSession), "row_key"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "begin", "end")

    chunks = _chunks(docs.select(F.xxhash64(id_col, text_key(text_col)).alias("row_key"),
                                 _lines(text_col).alias("line")))
    repeated = chunks.groupBy("chunk_key").count().where("count > 1").select("chunk_key")
    suspects = (chunks.join(repeated, "chunk_key").groupBy("row_key")
                .agg(F.collect_set(F.struct("begin", "end")).alias("suspects")))
    copies = (texts.join(suspects, "row_key")
              .select("doc_id", "row_key", _lines("text").alias("line"), "suspects")
              .select("doc_id", "row_key", F.explode(F.transform("suspects", lambda c: F.struct(
                  c["begin"].alias("begin"), c["end"].alias("end"),
                  _digest(F.col("line"), c["begin"], c["end"]).alias("same")))).alias("c"))
              .select("doc_id", "row_key", "c.*"))
    first = (copies.groupBy("same").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").select("same", "first"))
    after = F.when(F.col("first.row_key") == F.col("row_key"), F.greatest("begin", F.col("first.end") + 1)).otherwise(F.col("begin"))
    removed = (copies.withColumn("place", place).join(first, "same").where("place <> first")
               .select("row_key", after.alias("begin"), "end").where("begin <= end").distinct().groupBy("row_key")
               .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("begin", "end")))).alias("gone")))

    line = _lines("text")
    stays = F.array_except(F.sequence(F.lit(0), F.size(line) - 1), "gone")
    return (texts.join(removed, "row_key", "left")
            .select("doc_id",
                    F.when(F.col("gone").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(stays, lambda i: F.get(line, i)), "\n")).alias("text"),
                    F.size(line).alias("lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines")))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _digest(lines: Column, begin: Column, end: Column) -> Column:
    filled = F.filter(F.slice(lines, begin + 1, end - begin + 1), lambda x: x.rlike(r"\S"))
    return F.unhex(F.sha2(F.encode(F.array_join(filled, "\n"), "UTF-8"), 256))


def _chunks(rows: DataFrame) -> DataFrame:
    """Where the windows and the chunks of two lines or more begin and end in each text, and their hashes."""
    roll = F.transform("hash", lambda x, i: F.xxhash64(x, F.get("hash", i - 1)))
    cut = lambda i: (F.get("roll", i) < F.get("roll", i - 1)) & (F.get("roll", i) <= F.get("roll", i + 1))
    last = F.filter(F.sequence(F.lit(0), F.size("roll") - 1), lambda i: cut(i) | (i == F.size("roll") - 1))
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get("last", i - 1) + 1)
    span = lambda first, end: F.struct(first.cast("int").alias("begin"), end.cast("int").alias("end"))
    several = F.filter(F.transform("last", lambda end, i: span(begin(i), end)), lambda c: c["end"] > c["begin"])
    place = lambda i: F.get("filled", i)
    ahead = F.transform("ahead", lambda n, i: F.when(n > 0, span(place(i), place(i + n - 1))))
    behind = F.transform("behind", lambda n, i: F.when(n > 0, span(place(F.size("filled") - i - n), place(F.size("filled") - 1 - i))))
    windows = F.array_compact(F.array_distinct(F.concat(several, ahead, behind)))
    # Hashes skip nulls, and so blank lines.
    content = F.transform("hash", lambda x, i: F.when(F.get("words", i) > 0, x))
    inside = F.slice("content", F.col("begin") + 1, F.col("end") - F.col("begin") + 1)
    return (rows.select("row_key", F.transform("line", lambda x: F.xxhash64(x)).alias("hash"),
                        F.transform("line", lambda x: F.regexp_count(x, F.lit(r"\S+"))).alias("words"))
            .select("row_key", roll.alias("roll"), content.alias("content"),
                    F.filter("words", lambda n: n > 0).alias("counts"),
                    F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) > 0).alias("filled"))
            .select("row_key", "content", "filled", last.alias("last"), _reach(F.col("counts")).alias("ahead"),
                    _reach(F.reverse("counts")).alias("behind"))
            .select("row_key", "content", F.explode(windows).alias("at"))
            .select("row_key", "content", "at.*").where(F.exists(inside, lambda x: x.isNotNull()))
            .select("row_key", "begin", "end", F.xxhash64(inside).alias("chunk_key")))


def _reach(counts: Column) -> Column:
    """How many lines, from each on, it takes to have ``PASSAGE`` words; 0 if there are not as many."""
    # One number holds both the lines and the words so far.
    lines, words = lambda x: F.floor(x / 1000).cast("int"), lambda x: x % 1000
    add = lambda x, n: F.when(words(x) >= PASSAGE, x).otherwise(x + 1000 + F.least(n, F.lit(PASSAGE)))
    reached = lambda x: F.when(words(x) >= PASSAGE, lines(x)).otherwise(0)
    return F.transform(counts, lambda _, i: F.aggregate(F.slice(counts, i + 1, PASSAGE), F.lit(0), add, reached))
