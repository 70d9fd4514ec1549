"""Turn message threads with quoted text into conversations in reply order, without quotes.

Mail-like messages repeat what they answer, marked by one ``>`` for each level. Quoted lines
of one level that follow each other are a passage. Passages are stripped of their marks,
normalised, hashed, and joined to the latest earlier message of the conversation that says
the same. The source of a message's outermost quotes is what it replies to; following these
links gives each message its thread and depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import staged

_MARKS = r"^\s*>[\s>]*"


def plain_line(line: Column) -> Column:
    """A line without quote marks, letter case and extra blanks."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def passage_hash(lines: Column) -> Column:
    """Hash of the plain lines of a passage; null if nothing is left."""
    text = F.array_join(lines, "\n")
    return F.when(text != "", F.xxhash64(text))


def longest_line(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(""), lambda best, x: F.when(F.length(x) > F.length(best), x).otherwise(best))


def parsed_messages(messages: DataFrame, conversation: str, order: str, text: str) -> DataFrame:
    """(``conv``, ``at``, ``row``, ``body``, ``said``, ``quotes``) of each message.

    ``body`` is the text without quoted lines. ``said`` holds the hashes of its lines and of
    all of it. ``quotes`` has the level of each quoted passage, and what to find it by: the
    hash of all of it and, if only a part of a message is quoted, that of its longest line.
    """
    quoted = lambda line: line.rlike(_MARKS)
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"\s", ""))
    filled = lambda lines: F.filter(lines, lambda x: x != "")
    rows = (messages.select(F.col(conversation).alias("conv"), F.col(order).alias("at"), F.monotonically_increasing_id().alias("row"),
                            F.split(F.coalesce(F.col(text), F.lit("")), "\n").alias("lines"))
            .withColumn("own", F.filter("lines", lambda x: ~quoted(x)))
            .withColumn("marked", F.transform(F.filter("lines", quoted), lambda x: F.struct(level(x).alias("level"), plain_line(x).alias("line"))))
            .withColumn("plain", filled(F.transform("own", plain_line))))
    # A passage begins wherever the level changes, and ends where the next one begins.
    levels = F.col("marked.level")
    begins = F.filter(F.transform("marked", lambda _, k: F.when((k == 0) | (F.get(levels, k - 1) != F.get(levels, k)), k)), lambda k: k.isNotNull())
    rows = rows.withColumn("begins", begins)
    passage = lambda k, n: filled(F.slice(F.col("marked.line"), k + 1, F.coalesce(F.get("begins", n + 1), F.size("marked")) - k))
    runs = F.transform("begins", lambda k, n: F.struct(F.get(levels, k).alias("level"), passage(k, n).alias("lines")))
    return rows.select(
        "conv", "at", "row", F.trim(F.array_join("own", "\n")).alias("body"),
        F.array_distinct(F.array_compact(F.array_append(F.transform("plain", lambda x: F.xxhash64(x)), passage_hash(F.col("plain"))))).alias("said"),
        F.transform(runs, lambda r: F.struct(r["level"].alias("level"), F.array(
            passage_hash(r["lines"]), passage_hash(F.array(longest_line(r["lines"])))).alias("keys"))).alias("quotes"))


def _quote_sources(parsed: DataFrame) -> DataFrame:
    """(``row``, ``passage``, ``level``, ``source``): the latest earlier message that says each passage."""
    placed = parsed.where(F.col("conv").isNotNull() & F.col("at").isNotNull())
    said = placed.select("conv", "at", "row", F.explode("said").alias("key"), F.lit(1).alias("says"))
    asked = (placed.select("conv", "at", "row", F.posexplode("quotes").alias("passage", "quote"))
             .select("conv", "at", "row", "passage", "quote.level", F.posexplode("quote.keys").alias("choice", "key"))
             .where("key IS NOT NULL").withColumn("says", F.lit(0)))
    # Of messages at the same place the asking ones come first, so they don't find each other.
    # One sorted pass finds the latest source, however often a line like "ok" was said.
    so_far = Window.partitionBy("conv", "key").orderBy("at", "says").rowsBetween(Window.unboundedPreceding, 0)
    source = F.last(F.when(F.col("says") == 1, F.struct("at", "row")), ignorenulls=True).over(so_far)
    found = asked.unionByName(said, allowMissingColumns=True).withColumn("source", source).where("says = 0")
    return found.groupBy("row", "passage", "level").agg(
        F.min(F.when(F.col("source").isNotNull(), F.struct("choice", "source")))["source"].alias("source"))


def reply_ordered(messages: DataFrame, conversation: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """One row per message: conversation, order, ``body``, ``quotes``, ``reply_to``, ``thread`` and ``depth``.

    ``quotes`` lists each quoted passage's level and ``source``: the latest message of the
    conversation that says it before this one, or null. ``reply_to`` is the latest source of
    the outermost quotes, ``thread`` the message that the chain of replies starts from, and
    ``depth`` the steps from there. Sorting by conversation, thread, depth and order puts
    every message after the one it answers. A message that quotes nothing known starts a
    thread. Null texts are empty messages; messages with a null conversation or order link
    with nothing; messages that share both have quotes of their own. Other columns are ignored.
    """
    parsed = staged(parsed_messages(messages, conversation, order, text), "messages")
    sources = staged(_quote_sources(parsed).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("passage", "level", F.col("source.at").alias("source")))).alias("quotes"),
        F.max(F.when(F.col("level") == 1, F.col("source"))).alias("up")), "quotes")
    # Follow the links two, four, eight ... steps at once until all have reached a start.
    chain = staged(sources.where("up IS NOT NULL").select("row", "up", F.lit(1).alias("steps"), F.lit(True).alias("moved")), "replies")
    while not chain.where("moved").isEmpty():
        next_up = chain.select(F.col("row").alias("at_row"), F.col("up").alias("further"), F.col("steps").alias("more"))
        # Only messages that have not reached their start look further.
        going = chain.where("moved")
        chain = staged(going.join(next_up, going["up.row"] == next_up["at_row"], "left").select(
            "row", F.coalesce("further", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("moved")).union(chain.where("NOT moved")), "replies")
    starts = chain.select("row", F.col("up.at").alias("start"), "steps")
    kind = parsed.schema["at"].dataType.simpleString()
    return (parsed.select("conv", "at", "row", "body").join(sources, "row", "left").join(starts, "row", "left")
            .select(F.col("conv").alias(conversation), F.col("at").alias(order), "body",
                    F.coalesce(F.transform("quotes", lambda q: F.struct(q["level"].alias("level"), q["source"].alias("source"))),
                               F.array().cast(f"array<struct<level:int,source:{kind}>>")).alias("quotes"),
                    F.col("up.at").alias("reply_to"), F.coalesce("start", "at").alias("thread"), F.coalesce("steps", F.lit(0)).alias("depth")))
