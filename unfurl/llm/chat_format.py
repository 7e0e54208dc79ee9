"""Formatting conversations as training text, with typed content parts.

A turn's content is a text or a list of typed parts. Texts are escaped and
written out; images, audio and documents become placeholders in their place,
and each attachment is recorded with the tokens it expands to. The mask of
characters that count for the training loss covers what the assistant wrote.

A turn looks like ``<|turn|>role<|says|>content<|end|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: Tokens per unit of an attachment's size: image tiles, seconds of audio, document pages.
EXPANSION = {"image": 256, "audio": 25, "document": 512}

PARTS = "array<struct<kind:string,text:string,ref:string,size:long>>"


def escape(text: Column) -> Column:
    """Put a backslash before every bar and backslash, so that no text reads like a mark."""
    return F.regexp_replace(text, r"([\\|])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _visit(part: Column) -> Column:
    """The text form of one part; an unknown kind is written as its text."""
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in EXPANSION:
        shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def _expansion(part: Column) -> Column:
    tokens = F.lit(0)
    for kind, per_unit in EXPANSION.items():
        tokens = F.when(part["kind"] == kind, per_unit * F.greatest(F.coalesce(part["size"], F.lit(1)), F.lit(1))).otherwise(tokens)
    return tokens.cast("long")


def format_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", content: str = "text"
) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans`` and ``attachments``.

    ``content`` is a string or a list of parts (kind, text, ref, size). Turns
    follow their number, null first; rows with the same number follow role and
    then text. Null texts and roles are empty, and a null conversation id is a
    conversation of its own. ``loss_spans`` holds start and length, in
    characters of ``formatted``, of every assistant turn's content.
    ``attachments`` lists kind, ref, the number of the turn among the
    conversation's turns from 0, and the expanded token count, in reading order.
    """
    body = F.col(f"`{content}`")
    if isinstance(df.schema[content].dataType, T.StringType):
        # A plain text is a list with one text part.
        body = F.array(F.struct(F.lit("text"), body, F.lit(None), F.lit(None)))
    parts = F.coalesce(body.cast(PARTS), F.array().cast(PARTS))
    text = F.array_join(F.transform(parts, _visit), "")
    media = F.filter(parts, lambda p: F.coalesce(p["kind"].isin(*EXPANSION), F.lit(False)))
    attached = F.transform(media, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _expansion(p).alias("tokens")))
    name = F.coalesce(F.col(f"`{role}`"), F.lit(""))
    turns = df.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.struct(F.col(f"`{turn}`").alias("turn"), name.alias("role"), text.alias("text"), attached.alias("attached")).alias("t"),
    ).groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # Every turn's piece of text comes with the place where its content starts in it.
    pieces = turns.withColumn("pieces", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS)).alias("head"), t["text"].alias("text"),
        (t["role"] == "assistant").alias("counts"),
    )))
    spans = F.expr(f"""aggregate(pieces,
        named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,length:bigint>>)),
        (a, p) -> named_struct(
          'at', a.at + length(p.head) + length(p.text) + {len(END)},
          'spans', if(p.counts, array_append(a.spans, named_struct(
            'start', a.at + length(p.head), 'length', cast(length(p.text) as bigint))), a.spans))).spans""")
    listed = F.flatten(F.transform("turns", lambda t, i: F.transform(t["attached"], lambda x: F.struct(
        x["kind"].alias("kind"), x["ref"].alias("ref"), i.alias("turn"), x["tokens"].alias("tokens")))))
    return pieces.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"), listed.alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as a list of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda p: p != "")
    after = lambda p, mark: F.instr(p, mark) + len(mark)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring(p, F.lit(len(TURN) + 1), F.instr(p, SAYS) - 1 - len(TURN))).alias("role"),
        unescape(F.substring(p, after(p, SAYS), F.length(p))).alias("text"),
    ))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what can be read back from the result."""
    formatted = format_conversations(conversations).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
