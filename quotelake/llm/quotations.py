"""Conversations from mail whose replies quote earlier messages: link the quotes, then drop them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import run_dir

#: Quote marks at the start of a line: ">", "> >", ">>".
_MARKS = r"^(?:[ \t]*>)+"
#: The line that mail programs put above a quote.
_ATTRIBUTION = r"^On .{1,200} wrote:\s*$"
_LINE_END = r"\r\n|\r|\n"
_SENTENCE_END = r"(?<=[.!?]) "
#: Kinds of passages, from weak to strong evidence: a part of a text, a whole text, one with what it quotes.
_PART, _WHOLE, _QUOTING = range(3)


def own_text(text: Column) -> Column:
    """A message without its quoted lines and the lines that introduce them; null stays null."""
    lines = F.filter(F.split(text, _LINE_END), lambda x: ~x.rlike(_MARKS) & ~x.rlike(_ATTRIBUTION))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def _blocks(lines: Column) -> Column:
    """Every quoted block, and the message's own text, as one string: level, kind, words.

    A block is what stands at one quote level, up to a line quoted less deeply; as
    answers may stand between its parts, the parts also count as one. Each comes
    alone and, if it quotes in turn, with what it quotes.
    """

    def at(level: Column) -> Column:
        seen = F.filter(lines, lambda x: x.level <= level + 1)
        marked = F.transform(
            seen,
            lambda x: F.when(x.level < level, "\x03").when(x.level == level, x.words).otherwise(F.concat(F.lit("\x04"), x.words, F.lit("\x05"))),
        )
        text = F.regexp_replace(F.array_join(marked, " "), "\x05 \x04", " ")
        parts = F.concat(F.split(text, "\x03"), F.array(F.regexp_replace(text, " ?\x03", "")))
        alone = F.transform(parts, lambda x: F.trim(F.regexp_replace(x, " ?\x04[^\x05]*\x05", "")))
        quoting = F.filter(parts, lambda x: x.contains("\x04") & ~F.trim(x).rlike("^(?:\x04[^\x05]*\x05 ?)*$"))
        return F.concat(_keyed(level, _WHOLE, F.filter(alone, lambda x: x != "")), _keyed(level, _QUOTING, F.transform(quoting, lambda x: F.trim(x))))

    return F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda x: x.level)), at))


def _keyed(level: Column, kind: int, words: Column) -> Column:
    return F.transform(words, lambda x: F.concat_ws("\x01", level.cast("string"), F.lit(str(kind)), x))


def _paragraphs(lines: Column) -> Column:
    """Neighbouring lines of one quote level as one, so that it doesn't matter where they were broken; without blank lines."""

    def marks(x: Column) -> Column:
        return F.repeat(F.lit(">"), x.level)

    # each line ends with its marks too, so a line that goes on at the same level shows in one pattern
    coded = F.transform(lines, lambda x: F.when(x.words == "", "").otherwise(F.concat(marks(x), F.lit("\x01"), x.words, F.lit("\x01"), marks(x))))
    joined = F.split(F.regexp_replace(F.array_join(coded, "\n"), "\x01(>*)\n\\1\x01", " "), "\n")
    fields = F.transform(F.filter(joined, lambda x: x != ""), lambda x: F.split(x, "\x01"))
    return F.transform(fields, lambda x: F.struct(F.length(x[0]).alias("level"), x[1].alias("words")))


def passages(messages: DataFrame) -> DataFrame:
    """What can be found again of every message: its quote level (0: the message's own), its kind and the hash of its words.

    Whole blocks, alone and with what they quote, paragraphs, their sentences and
    single lines. Quote marks, case, white space and line breaks don't count, nor how
    often a message repeats a passage.
    """

    def read(line: Column) -> Column:
        bare = F.regexp_replace(line, _MARKS, "")
        marks = F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", "")
        words = F.trim(F.regexp_replace(F.lower(bare), r"[\s\x00-\x1f]+", " "))
        return F.struct(F.length(marks).alias("level"), F.when(F.trim(bare).rlike(_ATTRIBUTION), "").otherwise(words).alias("words"))

    lines = messages.select("id", "sent_at", F.transform(F.split("text", _LINE_END), read).alias("lines"))
    texts = lines.withColumn("paragraphs", _paragraphs(F.col("lines")))
    single = F.transform(F.filter("lines", lambda x: x.words != ""), lambda x: _keyed(x.level, _PART, F.array(x.words)))
    longer = F.transform("paragraphs", lambda x: _keyed(x.level, _PART, F.concat(F.array(x.words), F.split(x.words, _SENTENCE_END))))
    every = F.concat(F.flatten(single), F.flatten(longer), _blocks(F.col("paragraphs")))
    found = texts.select("id", "sent_at", F.explode(F.array_distinct(every)).alias("found"))
    level, kind, words = (F.split("found", "\x01")[i] for i in range(3))
    words = F.translate(words, " ", "")  # some scripts are broken inside words
    return found.select(
        "id", "sent_at", level.cast("int").alias("level"), kind.cast("int").alias("kind"),
        F.xxhash64(kind, words).alias("passage"), F.xxhash64(words, kind).alias("check"),
    )


def _latest_originals(found: DataFrame) -> DataFrame:
    """For every quoted passage, the last message sent before it that has the passage as its own, and how many have.

    A passage that very many messages share is split by day: the last original
    of each day is found first, and a day's quotes start from the day before.
    """
    key = ["passage", "check"]
    origin = F.when(F.col("level") == 0, F.struct("sent_at", "id"))
    dated = found.withColumns({"_day": F.to_date("sent_at"), "_origin": origin})
    daily = dated.groupBy(*key, "_day").agg(
        F.max("_origin").alias("_last"), F.count("_origin").alias("_sent"), F.max("level").alias("_quotes")
    )
    days = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = daily.withColumns({"_start": F.max("_last").over(days), "_before": F.coalesce(F.sum("_sent").over(days), F.lit(0))})
    starts = starts.filter("_quotes > 0").drop("_last", "_sent", "_quotes")
    # what was sent at the same instant can't be quoted yet
    before = Window.partitionBy(*key, "_day").orderBy(F.unix_micros("sent_at")).rangeBetween(Window.unboundedPreceding, -1)
    earlier, sent = F.max("_origin").over(before), F.count("_origin").over(before)
    joined = dated.join(starts, [*key, "_day"])
    return (
        joined.withColumns({"_found": F.coalesce(earlier, F.col("_start")), "originals": F.col("_before") + sent})
        .filter((F.col("level") > 0) & F.col("_found").isNotNull())
        .select("id", "level", "kind", "originals", F.col("_found.id").alias("original"), F.col("_found.sent_at").alias("original_sent_at"))
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """The message that each reply answers: (``id``, ``parent``) for messages whose quotes were found.

    A message whose whole text is quoted at the outermost level is the one answered.
    Else quotes that only one earlier message can have given come before those that
    several share, as greetings and signatures are. Then the outermost quotes decide,
    and among messages quoted at that level: whole texts before single passages, the
    rarest passage, the most passages, the latest message.
    """
    votes = _latest_originals(passages(messages)).groupBy("id", "level", "original", "original_sent_at").agg(
        F.max("kind").alias("kind"), F.min("originals").alias("originals"), F.count("*").alias("passages")
    )
    rank = F.struct(
        (F.col("level") == 1) & (F.col("kind") >= _WHOLE), F.col("originals") == 1, -F.col("level"), "kind", -F.col("originals"), "passages", "original_sent_at", "original"
    )
    return votes.groupBy("id").agg(F.max_by("original", rank).alias("parent"))


def build_conversations(messages: DataFrame, message_id: str = "id", sent_at: str = "sent_at", text: str = "text") -> DataFrame:
    """Messages as conversations in reply order, without quotes.

    Returns ``conversation`` (id of its first message), ``depth`` (replies from
    the first), ``id``, ``parent``, ``sent_at`` and ``text`` without quoted lines,
    range-sorted in that order, so a conversation of any length is fine. A
    parent always comes before its replies.

    Chains of replies are followed by doubling: each round, a message's known
    ancestor passes on its own, so the longest chain takes a logarithmic number of
    joins, each written to the shared folder.

    Messages with a null id are left out, as nothing can refer to them; of
    repeated ids one row stays, the earliest. A message with null text or time
    neither quotes nor is quoted and starts a conversation of its own. An empty
    table gives no rows. Other columns are ignored.
    """
    spark = messages.sparkSession
    folder = run_dir(spark, "conversations")
    named = messages.select(F.col(message_id).alias("id"), F.col(sent_at).cast("timestamp").alias("sent_at"), F.col(text).alias("text"))
    first = F.min_by(F.struct("sent_at", "text"), F.struct(F.col("sent_at").isNull(), "sent_at", F.xxhash64("text")))
    unique = named.filter("id IS NOT NULL").groupBy("id").agg(first.alias("m")).select("id", "m.sent_at", "m.text")
    unique.write.parquet(f"{folder}/messages")
    unique = spark.read.parquet(f"{folder}/messages")
    links = link_replies(unique.filter("sent_at IS NOT NULL"))
    state = unique.select("id").join(links, "id", "left").select(
        "id", "parent", F.coalesce("parent", "id").alias("ancestor"), F.col("parent").isNotNull().cast("int").alias("depth")
    ).withColumn("open", F.col("parent").isNotNull())
    step = 0
    while True:
        state.write.parquet(f"{folder}/step-{step}")
        state = spark.read.parquet(f"{folder}/step-{step}")
        if state.filter("open").isEmpty():
            break
        above = state.select(
            F.col("id").alias("_id"), F.col("ancestor").alias("_ancestor"), F.col("depth").alias("_depth"), F.col("open").alias("_open")
        )
        moved = state.filter("open").join(above, F.col("ancestor") == F.col("_id")).select(
            "id", "parent", F.col("_ancestor").alias("ancestor"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_open").alias("open")
        )
        state = state.filter("NOT open").unionByName(moved)
        step += 1
    return (
        state.join(unique, "id")
        .select(F.col("ancestor").alias("conversation"), "depth", "id", "parent", "sent_at", own_text(F.col("text")).alias("text"))
        .orderBy("conversation", "depth", "sent_at", "id")
    )
