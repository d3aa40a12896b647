"""Format conversations for training: one example for every assistant turn.

Each example holds all turns up to and including one assistant turn, and only that
reply is trained on.  Turns after the last reply form one more example with nothing to
train on, so that no turn is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"

#: Where a control string of this or another common template would begin.  A text that holds
#: one gets a backslash after its first character, one more than it already has there.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _header(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), _header(role), F.lit("\n"), escape(text), F.lit(f"{_CLOSE}\n"))


def format_conversations(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per example: ``key``, ``example`` (from 0), ``n_turns``, ``text``, ``loss_start``, ``loss_end``.

    The loss mask covers the characters from ``loss_start`` up to ``loss_end`` (exclusive);
    both are null where nothing is trained on.  Rows are ordered by ``turn``, ties by role
    and then text.  A null role or text counts as empty.  Each row with a null key is a
    conversation of its own.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    who = F.coalesce(F.col(role), F.lit(""))
    row = F.struct(F.col(turn).alias("turn"), who.alias("role"), plain.alias("text"))
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    turns = df.select(F.col(key).alias("key"), alone.alias("alone"), row.alias("row")).groupBy("key", "alone").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    marked = turns.select("key", F.transform("turns", lambda t: format_turn(t["role"], t["text"])).alias("marked"), F.transform("turns", lambda t: t["role"]).alias("roles"))
    last = F.size("marked") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("roles", i) == "assistant") | (i == last))
    examples = marked.select("key", "marked", "roles", F.posexplode(ends).alias("example", "end"))
    context = F.concat_ws("", F.slice("marked", F.lit(1), F.col("end")))
    reply = F.get("marked", F.col("end"))
    trained = F.get("roles", F.col("end")) == "assistant"
    return examples.select(
        F.col("key").alias(key), F.col("example").cast("long").alias("example"), (F.col("end") + 1).cast("long").alias("n_turns"),
        F.concat(context, reply).alias("text"),
        F.when(trained, F.length(context) + len(f"{_OPEN}assistant\n")).cast("long").alias("loss_start"),
        F.when(trained, F.length(context) + F.length(reply) - len(f"{_CLOSE}\n")).cast("long").alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of struct(role, text)."""
    pieces = F.filter(F.split(text, r"<\|im_start\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        end = F.instr(piece, "\n")
        role = F.replace(F.replace(F.left(piece, end - 1), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        body = F.substring(piece, end + 1, F.length(piece) - end - len(f"{_CLOSE}\n"))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def summarize_examples(examples: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read each conversation back from its examples: what was said, and what is trained on.

    Examples without a key are left out, as nothing tells their conversations apart.
    """
    loss = F.substring(F.col("text"), (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))
    read = examples.where(F.col(key).isNotNull()).select(key, "example", "n_turns", "text", F.coalesce(unescape(loss), F.lit("")).alias("loss"))
    whole = read.groupBy(key).agg(
        F.max("n_turns").alias("n_turns"), F.max_by("text", "n_turns").alias("longest"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"),
    )
    said = F.array_join(F.transform(read_turns(F.col("longest")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        key, "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
