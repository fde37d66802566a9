"""Render conversations to training text with typed content parts and a loss mask.

A message holds parts: text, image, audio or document. A visitor flattens them in order:
text is escaped, any other part becomes a numbered placeholder, its reference goes to the
conversation's attachment list, and its size is counted in expanded tokens. Messages are
wrapped in markers, and the spans of what assistants say form the loss mask.

Every marker starts with ``<|``. Escaped text cannot contain that pair: a backslash is
written ``\\\\b`` and ``<|`` is written ``\\\\l``, so any text, markers included, comes back as
it was. ``parsed_turns`` and ``loss_text`` read the output alone.

Defined cases: a null text is empty, a null role is an empty role; turns that share a
number are ordered by role and text; repeated rows are repeated turns; a null conversation
id is one conversation. A conversation becomes one string, so it must fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.columns import bind

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
LEARNED_ROLE = "assistant"

# Tokens that one unit of a part stands for: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

PART_TYPE = "array<struct<kind:string,text:string,reference:string,units:int>>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A message's parts when it is plain text."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
        F.lit(None).cast("int").alias("units"),
    )).cast(PART_TYPE)


def flattened_parts(parts: Column) -> Column:
    """``body, attachments, expanded_tokens`` of one message.

    A placeholder names the part's kind and its place among the message's attachments. An
    unknown kind is an attachment that expands to nothing.
    """

    def visit(parts: Column) -> Column:
        attached = F.filter(parts, lambda p: p["kind"] != "text")
        per_unit = F.create_map(*[F.lit(x) for item in TOKENS_PER_UNIT.items() for x in item])

        def add(state: Column, part: Column) -> Column:
            is_text = part["kind"] == "text"
            number = state["n"] + F.when(is_text, 0).otherwise(1)
            mark = F.concat(F.lit("<|"), F.regexp_replace(part["kind"], r"\W", ""), F.lit(" "), number.cast("string"), F.lit("|>"))
            text = F.coalesce(part["text"], F.lit(""))
            # "<" at the end of one text and "|" at the start of the next are a marker's pair too.
            pair = is_text & F.endswith(state["body"], F.lit("<")) & F.startswith(text, F.lit("|"))
            before = F.when(pair, F.concat(F.substring(state["body"], F.lit(1), F.length(state["body"]) - 1), F.lit("\\l")))
            rest = escaped(F.when(pair, F.substring(text, F.lit(2), F.length(text))).otherwise(text))
            body = F.concat(F.coalesce(before, state["body"]), F.when(is_text, rest).otherwise(mark))
            return F.struct(body.alias("body"), number.alias("n"))

        body = F.aggregate(parts, F.struct(F.lit("").alias("body"), F.lit(0).alias("n")), add, lambda s: s["body"])
        tokens = F.aggregate(
            attached, F.lit(0).cast("long"),
            lambda total, p: total + F.coalesce(F.try_element_at(per_unit, p["kind"]) * p["units"], F.lit(0)),
        )
        return F.struct(
            body.alias("body"),
            F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference")))
            .alias("attachments"),
            tokens.alias("expanded_tokens"),
        )

    known = F.transform(F.coalesce(parts, F.array().cast(PART_TYPE)), lambda p: F.struct(
        F.coalesce(p["kind"], F.lit("text")).alias("kind"), p["text"].alias("text"),
        p["reference"].alias("reference"), p["units"].alias("units"),
    ))
    return bind(known, visit)


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from messages ``conv_id, turn, role, parts``.

    ``formatted`` is the rendered text, ``loss_spans`` the start and length of every learned
    body in it, in code points; ``attachments`` and ``expanded_tokens`` cover all messages.
    """
    flat = messages.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            flattened_parts(F.col("parts")).alias("content")).alias("message"),
    )
    gathered = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("_messages"))

    def add(state: Column, m: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(m["role"]), F.lit(SAYS))
        start = state["at"] + F.length(head)
        size = F.length(m["content"]["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct(
            (start + size + len(END)).alias("at"),
            F.when(m["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    rendered = F.transform("_messages", lambda m: F.concat(
        F.lit(TURN), escaped(m["role"]), F.lit(SAYS), m["content"]["body"], F.lit(END)
    ))
    return gathered.select(
        "conv_id",
        F.array_join(rendered, "").alias("formatted"),
        F.aggregate("_messages", start, add, lambda s: s["spans"]).alias("loss_spans"),
        F.flatten(F.transform("_messages", lambda m: m["content"]["attachments"])).alias("attachments"),
        F.aggregate("_messages", F.lit(0).cast("long"), lambda n, m: n + m["content"]["expanded_tokens"])
        .alias("expanded_tokens"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn, read back from rendered text."""
    turns = F.split(formatted, r"<\|turn\|>", -1)

    def turn(piece: Column) -> Column:
        body = F.substring_index(F.substring_index(piece, SAYS, -1), "<|end|>", 1)
        return F.struct(
            unescaped(F.substring_index(piece, SAYS, 1)).alias("role"), unescaped(body).alias("text")
        )

    return bind(turns, lambda t: F.transform(F.slice(t, 2, F.size(t)), turn))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain ``conv_id, turn, role, text`` rows and digest what the output says."""
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    turns = F.array_join(F.transform(
        parsed_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    ), "")
    learned = F.col("_learned")
    return formatted_conversations(messages).withColumn("_learned", loss_text(F.col("formatted"), F.col("loss_spans"))).select(
        "conv_id",
        (F.size(F.split("formatted", r"<\|turn\|>", -1)) - 1).cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
    )
