"""Chat conversations as marked text with a loss mask, in DataFrame expressions.

A message is a list of typed parts. Text goes into the conversation as it is,
escaped; an image, a recording or a document leaves a placeholder, and its
reference and its size in tokens are recorded in the same order. Marks open
with ``<|``. Inside a text a backslash is doubled and ``<|`` becomes ``<\\|``,
so no text can forge a mark, and reading back restores every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>\n"
# Tokens that attachments stand for: square patches of an image, frames of a
# second of sound, and one page of a document.
PATCH, FRAMES, PAGE = 14, 25, 1024
ATTACHMENTS = ("image", "audio", "document")
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def text_parts(text: Column) -> Column:
    """The parts of a message that is one text."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), null.alias("uri"), null.alias("width"),
                            null.alias("height"), null.alias("seconds"), null.alias("pages")).cast(PART))


def escaped(text: Column) -> Column:
    """``text`` without any mark; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*ATTACHMENTS), F.lit(False))


def _flattened(parts: Column) -> Column:
    """The body of a message without empty texts, escaped as if neighbouring texts were one."""
    def flat(part: Column, place: Column) -> Column:
        before = F.get(parts, place - 1)
        across = ~_is_attachment(before) & before["text"].endswith("<") & part["text"].startswith("|")
        text = F.concat(F.when(across, F.lit("\\")).otherwise(F.lit("")), escaped(part["text"]))
        return F.when(_is_attachment(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(text)

    return F.array_join(F.transform(parts, flat), "")


def _tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; one if its size is unknown."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    size = (F.when(part["kind"] == "image", patches).when(part["kind"] == "audio", F.ceil(part["seconds"] * FRAMES))
            .otherwise(part["pages"] * PAGE))
    return F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1)).cast("long")


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation, its messages ordered by turn.

    - ``text``: the marked conversation.
    - ``loss``: for each assistant message, where its body starts in ``text``
      and how many characters it has (``start``, ``chars``), and the same start
      counted from the message's own mark (``offset``) with its number
      (``message``). Placeholders inside a body stand for attachments, not text.
    - ``attachments``: ``kind``, ``uri`` and ``tokens`` of each placeholder, in order.
    - ``expanded_tokens``: the sum of those tokens.

    A null role, text or list of parts counts as empty, and an unknown kind as
    text. Messages of one turn are ordered by role and text, null turns come
    first, and repeated rows repeat. Other columns are ignored.
    """
    given = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: _is_attachment(p) | (F.length(p["text"]) > 0))
    opening = F.concat(F.lit(TURN), escaped(F.col(role)), F.lit(BODY))
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        opening.alias("opening"), given.alias("given"))
    rows = rows.select("conversation", "turn", "role", "opening", _flattened(F.col("given")).alias("body"),
                       F.transform(F.filter("given", _is_attachment), lambda p: F.struct(
                           p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p).alias("tokens"))).alias("attachments"))
    rows = rows.withColumn("marked", F.concat("opening", "body", F.lit(END)))
    so_far = Window.partitionBy("conversation").orderBy("turn", "role", "marked", "attachments").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("message", F.count("*").over(so_far)).withColumn(
        "at", F.sum(F.length("marked")).over(so_far) - F.length("marked"))
    offset = F.length("opening").cast("long")
    span = F.when(F.col("role") == "assistant", F.struct(
        "message", (F.col("at") + offset).alias("start"), offset.alias("offset"), F.length("body").cast("long").alias("chars")))
    turns = F.array_sort(F.collect_list(F.struct("message", "marked", "attachments")))
    return (rows.groupBy("conversation").agg(turns.alias("turns"), F.array_sort(F.collect_list(span)).alias("loss"))
            .select(F.col("conversation").alias(conversation), F.array_join("turns.marked", "").alias("text"), "loss",
                    F.flatten("turns.attachments").alias("attachments"))
            .withColumn("expanded_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda s, t: s + t)))


def _marked_turns(text: Column) -> Column:
    parts = F.split(text, r"<\|turn\|>")
    return F.slice(parts, F.lit(2), F.size(parts) - 1)


def read_turns(text: Column) -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``, without placeholders."""
    def read(turn: Column) -> Column:
        body = F.substring_index(F.substring_index(turn, BODY, -1), END, 1)
        return F.struct(unescaped(F.substring_index(turn, BODY, 1)).alias("role"), _without_placeholders(body).alias("text"))

    return F.transform(_marked_turns(text), read)


def _without_placeholders(body: Column) -> Column:
    return unescaped(F.regexp_replace(body, rf"<\|(?:{'|'.join(ATTACHMENTS)})\|>", ""))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, one for each assistant message."""
    def read(marks: Column) -> Column:
        return F.transform(loss, lambda s: _without_placeholders(F.substring(
            F.element_at(marks, s["message"].cast("int")), (s["offset"] - len(TURN) + 1).cast("int"), s["chars"].cast("int"))))

    # As the only element of an array, the split text is computed once and not for each message.
    return F.element_at(F.transform(F.array(_marked_turns(text)), read), 1)


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of what is read back from formatted conversations, to compare with their source."""
    turns = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select(conversation, "text", turns.alias("turns"), F.array_join(read_loss(F.col("text"), F.col("loss")), "").alias("masked"),
                             F.size(read_turns(F.col("text"))).cast("long").alias("n_turns"), "expanded_tokens")
            .select(conversation, "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("masked").cast("long").alias("loss_chars"),
                    F.sha2("masked", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"), "expanded_tokens"))
