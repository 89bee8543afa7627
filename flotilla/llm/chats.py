"""Chat transcripts for training, from messages with text and attachments.

A message is a list of typed parts. Each kind of part has a visitor that says
what stands for it in the transcript: a text stands for itself, an attachment
for a placeholder whose reference and number of tokens are recorded in order.
Only built-in column functions are used.

Turns read ``<|im_start|>role``, a line break, the content, ``<|im_end|>``,
a line break. Within contents no control string can occur: a backslash follows
each ``<`` before ``|``, a backslash or the end of its part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# Pixels at each side of the square that takes one token, and tokens of a second and a page.
IMAGE_PATCH, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 800

PART_TYPE = ("struct<kind:string,text:string,uri:string,width:int,height:int,"
             "seconds:double,pages:int>")


def escaped(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[\\|]|\z)", r"<\\")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_content(text: Column) -> Column:
    """A message's parts where it has only a text."""
    return F.array(F.from_json(F.lit("{}"), PART_TYPE).withField("kind", F.lit("text"))
                   .withField("text", text))


def _patches(part: Column) -> Column:
    return F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)


# Tokens that each kind of attachment takes once it is expanded.
ATTACHMENT_TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": _patches,
    "audio": lambda part: F.ceil(part["seconds"] * AUDIO_TOKENS),
    "document": lambda part: part["pages"] * PAGE_TOKENS,
}


def _shown(part: Column) -> Column:
    """What stands for one part: its placeholder or its text."""
    return F.when(part["kind"].isin(*ATTACHMENT_TOKENS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
                  ).otherwise(escaped(part["text"]))


def _attachment(part: Column) -> Column:
    """Kind, reference and tokens of an attachment; one of unknown size takes one token."""
    tokens = F.coalesce(*[F.when(part["kind"] == kind, count(part))
                          for kind, count in ATTACHMENT_TOKENS.items()], F.lit(1))
    return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"),
                    F.greatest(tokens, F.lit(1)).cast("long").alias("tokens"))


def format_chats(messages: DataFrame) -> DataFrame:
    """One transcript per conversation.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``content``, an
    array of parts (``PART_TYPE``); other columns are ignored. Turns stand in
    ascending order, null first; equal turns by role, then content; repeated
    rows are all kept. Null roles, contents and texts count as empty, and a
    part of an unknown kind as text. A conversation is one value, so its text
    must fit in one.

    Columns: ``conv_id``; ``segments``, whose ``text`` put together is the
    transcript, each with ``loss``, true for what a model should learn to
    write; ``attachments`` with ``kind``, ``uri`` and ``tokens``, in the order
    of their placeholders; ``attachment_tokens``, their sum.
    """
    parts = F.coalesce("content", F.array().cast(f"array<{PART_TYPE}>"))
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _shown), "").alias("shown"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*ATTACHMENT_TOKENS)), _attachment).alias("attached"))
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "shown", "attached"))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        # a role ends at the line break, so its own line breaks are written as %0A
        role = escaped(F.replace(F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
        return F.array(segment(F.concat(F.lit(TURN_START), role, F.lit("\n")), F.lit(False)),
                       segment(turn["shown"], turn["role"] == LEARNED_ROLE),
                       segment(F.lit(f"{TURN_END}\n"), F.lit(False)))

    attachments = F.flatten(F.transform("turns", lambda turn: turn["attached"]))
    return chats.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def transcript(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_texts(segments: Column) -> Column:
    """The texts under the loss mask, in order, as they were before escaping."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"]))


def read_turns(text: Column) -> Column:
    """Role and text of each turn of a transcript; attachments stay placeholders."""
    turns = F.filter(F.split(text, r"<\|im_start\|>"), lambda _, place: place > 0)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        content = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - len(TURN_END) - 2)
        role = F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescaped(content).alias("text"))

    return F.transform(turns, read)


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations of plain texts and check what can be read back from them.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Columns:
    ``conv_id``, the number of turns, a digest of their roles and texts, length
    and digest of the learned text, and the transcript's length.
    """
    chats = format_chats(messages.select("conv_id", "turn", "role", text_content(F.col("text")).alias("content")))
    read = chats.select("conv_id", F.array_join(learned_texts(F.col("segments")), "").alias("learned"),
                        transcript(F.col("segments")).alias("formatted"))
    turns = read_turns(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
