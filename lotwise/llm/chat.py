"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are context, and only its text is trained on. Turns are marked with
control strings; the same strings inside texts or roles are escaped, so the
formatted text reads back to exactly the turns it was made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Put one more "!" into every "<", "!"..., "|" run, so that no control string is left."""
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def prefix_examples(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                    text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per reply: ``<conversation>, example, formatted, loss_start, loss_end``.

    ``formatted`` is the marked-up context followed by the reply;
    [loss_start, loss_end) are the characters of it to train on. Turns after
    the last reply (or a conversation without one) form a last example with
    an empty loss span, so no turn is lost. NULL texts and roles count as
    empty, rows with equal ``order`` are ordered by role and text, repeated
    rows stay, and a NULL conversation id is a conversation of its own.
    Other columns are ignored. A reply's context is repeated for each later
    reply, as training on every turn needs.
    """
    blank = F.lit("")
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(order).alias("at"),
        F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text"))
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns"))
    marked = whole.select(
        "conversation",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == trained_role).alias("trained"),
            F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"))).alias("turns"))
    ends = F.filter(F.transform("turns", lambda t, i: F.when(t["trained"] | (i == F.size("turns") - 1), i)),
                    lambda i: i.isNotNull())
    each = marked.select("conversation", "turns", F.posexplode(ends).alias("example", "last"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last")),
                                      lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    final = F.get("turns", F.col("last"))
    return (each.select("conversation", "example", F.concat(before, final["head"]).alias("context"),
                        final["body"].alias("body"), final["trained"].alias("trained"))
            .select(F.col("conversation").alias(conversation), "example",
                    F.concat("context", "body", F.lit(END + "\n")).alias("formatted"),
                    F.char_length("context").alias("loss_start"),
                    (F.char_length("context") + F.when(F.col("trained"), F.char_length("body")).otherwise(0))
                    .alias("loss_end")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda p: p != "")

    def turn(piece: Column) -> Column:
        inner = F.substring(piece, F.lit(len(START) + 1), F.char_length(piece))
        cut = F.instr(inner, "\n")
        return F.struct(
            unescape(F.replace(F.substring(inner, F.lit(1), cut - 1), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
            unescape(F.substring(inner, cut + 1, F.char_length(inner))).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, read back from its examples: turn count, checksums of turns and of trained text, sizes."""
    trained = unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    per = (examples.select(F.col(conversation).alias("conversation"), "example", "formatted", trained.alias("trained"))
           .groupBy("conversation")
           .agg(F.max_by("formatted", "example").alias("whole"),
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))),
                                         lambda e: e["trained"]), "").alias("trained"),
                F.sum(F.char_length("formatted")).cast("bigint").alias("formatted_chars")))
    turns = per.withColumn("turns", read_turns(F.col("whole")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        F.col("conversation").alias(conversation), F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
