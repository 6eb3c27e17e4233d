"""Conversations as training text that can be read back exactly.

Every turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. A turn is parsed back as soon as it is
rendered; where that does not give its role and text again, because they hold control strings or look
escaped already, each control string in them gets a backslash after its first character, or one more if
it has some. That can always be undone, so the second attempt is identical.

All of this is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The template's own marks, and those of other common templates, which tokenizers may know too.
_CONTROL = r"([<\[])(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPED = _CONTROL.replace(r"(\\*)", r"\\(\\*)")
_MARKS = r"[<\[](?:\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>)"
#: Turns that are put together before whole conversations are.
BLOCK = 64


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def parsed(formatted: Column) -> Column:
    """Turns of a formatted text, as an array of (role, text)."""
    turns = F.split(formatted, r"<\|im_start\|>")
    turns = F.slice(turns, F.lit(2), F.size(turns))
    return F.transform(turns, lambda t: F.transform(F.array(F.split(t, _MARKS)), lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text")))[0])


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted, and segments.

    ``turns`` has conv_id, turn, role and text, one row for each turn; other columns are ignored. Turns
    stand in order of turn, those of the same number by role and text, repeated rows included; null
    numbers come first. Null roles and texts count as empty. Turns with a null conv_id form a
    conversation of their own. ``segments`` cuts the formatted text into pieces (text, loss); loss is
    true for the texts with role ``learned``, from which a model learns.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    role, text = F.col("role"), F.col("text")
    rows = rows.withColumn("back", F.split(rendered(role, text), _MARKS))
    same = (F.size("back") == 4) & (unescaped(F.col("back")[1]) == role) & (unescaped(F.col("back")[2]) == text)
    turn = F.struct("turn", "role", "text", F.when(same, role).otherwise(escaped(role)).alias("head"), F.when(same, text).otherwise(escaped(text)).alias("body"))
    blocks = rows.select("conv_id", F.floor(F.col("turn") / BLOCK).alias("block"), turn.alias("t")).groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # Only what the text is made of goes on, block by block.
    pieces = F.transform("turns", lambda t: F.struct(rendered(t["head"], t["body"]).alias("whole"), t["head"].alias("head"), t["body"].alias("body"), (t["role"] == learned).alias("loss")))
    whole = blocks.select("conv_id", F.struct("block", pieces.alias("pieces")).alias("b")).groupBy("conv_id").agg(F.array_sort(F.collect_list("b")).alias("blocks"))
    whole = whole.select("conv_id", F.flatten(F.transform("blocks", lambda b: b["pieces"])).alias("pieces"))

    def cut(t: Column) -> Column:
        parts = (F.concat(F.lit(START), t["head"], F.lit(SEPARATOR)), F.lit(False)), (t["body"], t["loss"]), (F.lit(END), F.lit(False))
        return F.array(*[F.struct(x.alias("text"), loss.alias("loss")) for x, loss in parts])

    return whole.select("conv_id", F.array_join(F.transform("pieces", lambda t: t["whole"]), "").alias("formatted"), F.flatten(F.transform("pieces", cut)).alias("segments"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of the turns and of the learned text of every conversation, both read back from its
    formatted text, to compare with the source."""
    found = format_conversations(turns).withColumn("turns", parsed(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    found = found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    return found.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
