"""Builds conversations from messages that quote what they answer."""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.session import written

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)(.*)", re.S)
_INTRODUCTION = re.compile(r".*\b(wrote|writes|schrieb|escribió|a écrit)\s*:\s*", re.S)


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The text without quoted lines, and all passages as ``(level, line)``:
    level 0 is the author's own, 1 what a ``>`` quotes, 2 what that quoted. A
    line that only introduces a quote ("... wrote:") goes with it."""
    passages = []
    for line in text.split("\n"):
        marked = _MARKS.fullmatch(line)
        level, line = (marked[1].count(">"), marked[2]) if marked else (0, line)
        if passages and passages[-1][0] < level and _INTRODUCTION.fullmatch(passages[-1][1]):
            passages.pop()
        passages.append((level, line))
    return "\n".join(line for level, line in passages if level == 0).strip("\n"), passages


def _key(line: str) -> int | None:
    """Hash of a passage without regard to case, spacing and punctuation."""
    words = re.findall(r"\w+", line.lower())
    return xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63) if words else None


#: How closely a quote matches a message: it repeats all of it together with what
#: it answers, a line of it below the same quote, or just a line.
WHOLE, BELOW, LINE = 3, 2, 1


def passage_keys(passages: list[tuple[int, str]]) -> dict[tuple[int, int], int]:
    """``(closeness, hash)`` of what a message wrote, with its length. Seen from a
    reply, whose quotes stand one level deeper, the same text gives the same
    hashes. Levels below what the message itself quotes do not count, because
    mail programs cut them off."""
    lines = [(level, _key(line), len(line)) for level, line in passages if 0 <= level < 2]
    lines = [line for line in lines if line[1] is not None]
    found, above = {}, None
    for level, key, size in lines:
        if level:
            above = key
            continue
        for closeness, value in ((BELOW, f"{above} {key}"), (LINE, f"{key}")):
            at = closeness, _hash(f"{closeness} {value}")
            found[at] = found.get(at, 0) + size
    if found:
        found[WHOLE, _hash(" ".join(f"{level} {key}" for level, key, _ in lines))] = sum(line[2] for line in lines)
    return found


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def link_quotes(
    messages: DataFrame, id_col: str = "message_id", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per message: ``conversation_id``, ``id_col``, ``reply_to``,
    ``role_col``, ``text_col`` (without quotes), sorted by the first two.

    Ids are unique and rise with time. Each quoted passage belongs to the latest
    earlier message that wrote it. A message answers the one of these that it
    quotes as a whole, together with what that one answered; failing that, the
    one of which it quotes most characters below the same earlier quote, then
    most characters at all, then the latest. Messages linked by replies form a
    conversation, named by its first message. A message that quotes nothing
    known has no ``reply_to`` and opens one. A null text counts as empty; null
    ids are left out.
    """

    def parse(batches):
        for batch in batches:
            texts, own, quoted = [], [], []
            for text in batch.column(2).to_pylist():
                clean, passages = parse_quotes(text or "")
                texts.append(clean)
                own.append([key for _, key in passage_keys(passages)])
                asked = passage_keys([(level - 1, line) for level, line in passages])
                quoted.append([{"closeness": c, "key": key, "size": n} for (c, key), n in asked.items()])
            one = pa.list_(pa.struct([("closeness", pa.int32()), ("key", pa.int64()), ("size", pa.int64())]))
            columns = [pa.array(texts, pa.string()), pa.array(own, pa.list_(pa.int64())), pa.array(quoted, one)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], schema.names)

    quote = T.StructType([
        T.StructField("closeness", T.IntegerType()), T.StructField("key", T.LongType()), T.StructField("size", T.LongType())
    ])
    schema = T.StructType([
        T.StructField("id", messages.schema[id_col].dataType), T.StructField("role", messages.schema[role_col].dataType),
        T.StructField("text", T.StringType()), T.StructField("own", T.ArrayType(T.LongType())),
        T.StructField("quoted", T.ArrayType(quote)),
    ])
    rows = messages.where(F.col(id_col).isNotNull()).select(id_col, role_col, text_col)
    parsed = written(rows.mapInArrow(parse, schema), "parsed-messages")
    quotes = latest_earlier(parsed.select("id", F.explode("own").alias("key")), parsed.select("id", F.inline("quoted")))

    def quoted(closeness: int):
        return F.coalesce(F.sum(F.when(F.col("closeness") == closeness, F.col("size"))), F.lit(0))

    sources = quotes.groupBy("id", "original").agg(F.struct(quoted(WHOLE), quoted(BELOW), quoted(LINE), "original").alias("match"))
    replies = written(sources.groupBy("id").agg(F.max("match")["original"].alias("reply_to")), "replies")
    threads = first_messages(replies)
    return (
        parsed.join(replies, "id", "left").join(threads, "id", "left")
        .select(F.coalesce("first", "id").alias("conversation_id"), F.col("id").alias(id_col), "reply_to",
                F.col("role").alias(role_col), F.col("text").alias(text_col))
        .orderBy("conversation_id", id_col)
    )


def first_messages(replies: DataFrame) -> DataFrame:
    """``id`` and ``first``, the start of its conversation, for each row of
    ``replies`` (``id``, ``reply_to``; a message answers an earlier one only).

    Every message that does not yet know the start takes over what the message
    it points at points at. That doubles the distance each time, and those that
    have arrived at the start take no further part."""
    answers = replies.select(F.col("id").alias("reply_to"), F.lit(True).alias("open"))
    known = replies.join(answers, "reply_to", "left").select(
        "id", F.col("reply_to").alias("first"), F.coalesce("open", F.lit(False)).alias("open")
    )
    known = written(known, "conversation-starts")
    while not known.where("open").isEmpty():
        above = known.select(F.col("id").alias("first"), F.col("first").alias("next"), F.col("open").alias("next_open"))
        moved = known.where("open").join(above, "first").select("id", F.col("next").alias("first"), F.col("next_open").alias("open"))
        known = written(known.where("NOT open").unionByName(moved), "conversation-starts")
    return known.drop("open")


def latest_earlier(originals: DataFrame, quotes: DataFrame) -> DataFrame:
    """The rows of ``quotes`` with ``original``: the greatest ``id`` in
    ``originals`` below their own with the same ``key``; without one they go.

    A key may be very frequent. So rows are sorted into ranges of key and id,
    and each range of a key looks back at its own rows and at the last original
    of the ranges before."""
    both = quotes.withColumn("original", F.lit(None).cast(quotes.schema["id"].dataType)).unionByName(
        originals.select("id", "key", F.col("id").alias("original")), allowMissingColumns=True
    )
    ranged = written(both.repartitionByRange("key", "id").withColumn("range", F.spark_partition_id()), "quotes-by-key")
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("key", "range").agg(F.max("original").alias("last")).select(
        "key", "range", F.max("last").over(earlier).alias("carried")
    )
    wrote = F.col("original").isNotNull()
    here = Window.partitionBy("key", "range").orderBy("id", wrote).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("before", F.max("original").over(here)).where(~wrote).join(carried, ["key", "range"])
    return found.withColumn("original", F.coalesce("before", "carried")).where(wrote).select(*quotes.columns, "original")
