"""Conversations as training text with a loss mask, from typed content parts.

A turn's content is a list of parts: text, or an image, audio or document that
is attached. Parts are flattened in order; an attachment leaves a placeholder in
the text, and its reference and the tokens that it will expand to are recorded.

A turn is written ``<|turn|>role<|says|>content<|end|>`` and a line end. Strings
in a role or text that a chat template could take for its own (``<|``, ``</s>``,
``[INST]`` and the like) are broken up by a backslash after their first
character, and a backslash is doubled; :func:`unescaped` takes this back exactly.

The result keeps the text in segments, of which only the assistant's contents
count for the loss. All work is column expressions. A conversation is one
training example, so its turns do come together in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
CONTROL = r"(\\|<(?=\||<|/?[A-Za-z_]+>)|\[(?=/?[A-Z_]+\]))"

#: What one token stands for: pixels of an image, milliseconds of audio, words of a document.
UNITS_PER_TOKEN = {"image": 784, "audio": 40, "document": 0.75}


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def _flatten(part: Column, place: Column) -> Column:
    """One part as its text and, for an attachment, what is recorded of it; unknown kinds leave nothing."""
    known = part["kind"].isin(*UNITS_PER_TOKEN)
    per_token = F.element_at(F.create_map(*[F.lit(x) for pair in UNITS_PER_TOKEN.items() for x in pair]), part["kind"])
    placeholder = F.concat(F.lit("<|"), part["kind"], F.lit(" "), place.cast("string"), F.lit("|>"))
    attachment = F.struct(
        place.cast("int").alias("place"), part["kind"].alias("kind"), part["ref"].alias("ref"),
        F.ceil(F.coalesce(part["units"], F.lit(0.0)) / per_token).cast("long").alias("tokens"),
    )
    return F.struct(
        F.when(part["kind"] == "text", escaped(F.coalesce(part["text"], F.lit("")))).when(known, placeholder).otherwise("").alias("text"),
        F.when(known, attachment).alias("attachment"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and ``content`` (parts of kind, text, ref and units).

    Returns conv_id, ``segments`` (text and whether it counts for the loss) and
    ``attachments`` (turn, place in its content, kind, ref, tokens). Turns with
    equal numbers are ordered by role and content; null roles, contents and
    texts are empty; a null conv_id is a conversation of its own.
    """
    flat = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.transform(F.coalesce("content", F.array()), _flatten).alias("parts"),
    )
    turn = F.struct(
        "turn", "role", F.array_join(F.transform("parts", lambda part: part["text"]), "").alias("text"),
        F.filter(F.transform("parts", lambda part: part["attachment"]), lambda attachment: attachment.isNotNull()).alias("attachments"),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return flat.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id",
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    segment(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS)), F.lit(False)),
                    segment(t["text"], t["role"] == "assistant"), segment(F.lit(END), F.lit(False)),
                ),
            )
        ).alias("segments"),
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.transform(t["attachments"], lambda a: F.struct(t["turn"].alias("turn"), a["place"].alias("place"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))),
            )
        ).alias("attachments"),
    )


def full_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What counts for the loss, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    return F.transform(
        F.filter(F.split(formatted, r"<\|end\|>\n"), lambda turn: turn != ""),
        lambda turn: F.struct(
            unescaped(F.substring_index(F.substr(turn, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
            unescaped(F.substring_index(turn, SAYS, -1)).alias("text"),
        ),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each conversation, read back from its formatted text and loss mask."""
    whole = formatted.select("conv_id", full_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    turns = whole.select("conv_id", F.length("text").alias("formatted_chars"), "loss", read_turns(F.col("text")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
