"""Chat formatting from quotations: find out which message answers which, and drop the quotes.

Lines that begin with ``>`` are quoted, once for each mark. Consecutive lines of one level are a passage. Passages are
normalised, hashed and looked up among what earlier messages wrote themselves, and the latest one that fits is answered.
A passage counts most together with the deeper quote beside it, since a short answer such as "Thanks!" is common, but seldom
to the same words. Following the answers up to a message that answers nothing gives the conversation.

A phrase that very many messages contain is looked up in slices of the message ids, so that no task gets all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.llm.common import let, staged

_MARKS = "^(?:[ \\t]*>)+[ \\t]?"
SLICES = 4096

#: What a match rests on, from the best: a passage beside the words it answers, a passage, one line of a passage.
ANSWER, PASSAGE, LINE = 0, 1, 2


def _lines(text: Column) -> Column:
    """The lines of a message with their quote level and their normalised words."""

    def parsed(line: Column) -> Column:
        body = F.regexp_replace(line, _MARKS, "")
        return F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
            body.alias("body"),
            F.trim(F.regexp_replace(F.lower(body), "\\s+", " ")).alias("plain"),
        )

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\\r?\\n"), parsed)


def _passages(lines: Column) -> Column:
    """Runs of lines of one level as ``level`` and ``plain``; runs without words are left out."""
    begins = lambda line, k: F.when((k == 0) | (line["level"] != F.get(lines, k - 1)["level"]), k)

    def run(begin: Column, end: Column) -> Column:
        own = F.transform(F.slice(lines, begin + 1, end - begin), lambda line: line["plain"])
        return F.struct(F.get(lines, begin)["level"].alias("level"), F.array_join(F.array_remove(own, ""), " ").alias("plain"))

    runs = let(
        F.array_compact(F.transform(lines, begins)),
        lambda starts: F.transform(starts, lambda begin, k: run(begin, F.coalesce(F.get(starts, k + 1), F.size(lines)))),
    )
    return F.filter(runs, lambda passage: passage["plain"] != "")


def _keys(lines: Column) -> Column:
    """Everything by which a message can be found or names another: level, kind, size and hash."""

    def key(kind: int, passage: Column, *beside: Column) -> Column:
        return F.struct(
            passage["level"].alias("level"), F.lit(kind).alias("kind"), F.length(passage["plain"]).alias("size"),
            F.xxhash64(passage["plain"], *beside).alias("hash"),
        )

    def answers(passages: Column, step: int) -> Column:
        def answer(passage: Column, k: Column) -> Column:
            other = F.get(passages, k + step)
            return F.when(other["level"] == passage["level"] + 1, key(ANSWER, passage, other["plain"]))

        return F.array_compact(F.transform(passages, answer))

    single = F.transform(F.filter(lines, lambda line: line["plain"] != ""), lambda line: key(LINE, line))
    return let(_passages(lines), lambda passages: F.concat(
        answers(passages, -1), answers(passages, 1), F.transform(passages, lambda p: key(PASSAGE, p)), single
    ))


def parse_messages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``role``, the ``content`` without quotes, and the ``keys`` of what is written and quoted."""
    own = lambda lines: F.transform(F.filter(lines, lambda line: line["level"] == 0), lambda line: line["body"])
    parsed = let(_lines(F.col("text")), lambda lines: F.struct(
        F.regexp_replace(F.array_join(own(lines), "\n"), "^\\s+|\\s+$", "").alias("content"), _keys(lines).alias("keys")
    ))
    return messages.select("message_id", "role", parsed.alias("parsed")).select("message_id", "role", "parsed.*")


def link_replies(parsed: DataFrame) -> DataFrame:
    """``message_id`` and the earlier ``reply_to`` for every parsed message that quotes one.

    Ids are integers in the order of sending. The least deeply quoted passage decides, then the kind of match and its length;
    of several messages that wrote the same, the latest before the reply is taken. One line out of a passage that isn't
    found as a whole only counts if a single message wrote it.
    """
    keys = parsed.where("message_id IS NOT NULL").select("message_id", F.inline("keys"))
    written = keys.where("level = 0").select("hash", "message_id", F.col("message_id").alias("original")).distinct()
    quoted = keys.where("level > 0").groupBy("hash", "message_id").agg(F.min(F.struct("level", "kind", -F.col("size"))).alias("rank"))
    ends = parsed.agg(F.min("message_id").alias("low"), F.max("message_id").alias("high"))
    rows = written.unionByName(quoted, allowMissingColumns=True).join(F.broadcast(ends))
    width = (F.col("high") / SLICES - F.col("low") / SLICES) + 1
    rows = rows.withColumn("slice", F.floor((F.col("message_id") - F.col("low").cast("double")) / width)).drop("low", "high")

    before = Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("hash", "slice").agg(F.max("original").alias("latest"), F.count("original").alias("n"), F.count("rank").alias("asked"))
    slices = slices.select(
        "hash", "slice", F.max("latest").over(before).alias("earlier"), F.sum("n").over(Window.partitionBy("hash")).alias("writers"), "asked"
    ).where("asked > 0 AND writers > 0")
    near = Window.partitionBy("hash", "slice").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.join(slices, ["hash", "slice"]).withColumn("original", F.coalesce(F.max("original").over(near), "earlier"))
    found = found.where(f"rank IS NOT NULL AND original IS NOT NULL AND (rank.kind < {LINE} OR writers = 1)")
    best = F.min(F.struct("rank", (-F.col("original")).alias("latest")))
    return found.groupBy("message_id").agg((-best["latest"]).alias("reply_to"))


def _conversations(replies: DataFrame) -> DataFrame:
    """The first message of each message's conversation and the number of answers in between.

    Each round doubles the distance that is known, so a thread of a thousand answers takes ten rounds. Only messages
    that have not reached their first message go on, so a few long threads don't make all others wait in every round.
    """
    rest = replies.select("message_id", F.col("reply_to").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    done = rest.limit(0)
    while not rest.isEmpty():
        above = done.unionByName(rest).select(
            F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("further")
        )
        moved = rest.drop("open").join(above, "top", "left").select(
            "message_id",
            F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("further", F.lit(False)).alias("open"),
        )
        moved = staged(moved, "threads")
        done, rest = done.unionByName(moved.where("NOT open")), moved.where("open")
    return done.drop("open")


def format_chats(messages: DataFrame) -> DataFrame:
    """Messages as turns of conversations: sort by ``conversation_id``, ``depth``, ``message_id`` for reply order.

    ``messages`` has ``message_id`` (integer, in the order of sending), ``role`` and ``text``. The result has, besides,
    ``reply_to`` (NULL for a first message), ``content`` (the text without quotes) and ``turn`` (role and content in chat
    markup; a NULL role is ``user``). Rows with a repeated id are all kept; a NULL id is a conversation without an id.
    """
    parsed = staged(parse_messages(messages), "parsed_messages")
    replies = staged(link_replies(parsed), "replies")
    threads = replies.join(_conversations(replies), "message_id")
    role = F.coalesce("role", F.lit("user"))
    return parsed.select("message_id", role.alias("role"), "content").join(threads, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id",
        "reply_to",
        "role",
        "content",
        F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "content", F.lit("<|im_end|>")).alias("turn"),
    )
