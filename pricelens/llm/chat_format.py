"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are context and only that reply is trainable.  A turn is written as

    <|im_start|>ROLE
    TEXT<|im_end|>

Control strings inside roles and texts are escaped reversibly: every ``<|``
becomes ``<||``, and a line break in a role becomes ``<|n>``.

A conversation is rendered once, with the places of its replies.  Expanding them
cuts each example's ``prompt`` and ``reply`` from it, one row at a time.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import let, running_places

START = "<|im_start|>"
END = "<|im_end|>\n"
END_PATTERN = r"<\|im_end\|>\n"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n>"), F.lit("\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``rendered`` and ``targets``, the
    places (``turn``, and ``start`` and ``length`` in code points, from 0) of assistant replies.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by ``turn``, null first; rows with the same
    number by role, then text, and repeated rows stay.  A null role or text
    counts as empty.  Null ``conv_id`` forms one conversation."""
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("t"),
    )
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))
    pieces = ordered.select(
        "conv_id",
        F.transform(
            "ts",
            lambda t, i: F.struct(
                i.alias("turn"),
                F.concat(F.lit(START), _escape_role(t.role), F.lit("\n")).alias("head"),
                escape(t.text).alias("body"),
                (t.role == "assistant").alias("trainable"),
            ),
        ).alias("ps"),
    )

    def place(at, p):
        start, length = at + F.length(p.head), F.length(p.body)
        target = F.struct(p.turn.alias("turn"), start.alias("start"), length.cast("long").alias("length"))
        return F.struct((start + length + len(END)).alias("at"), F.when(p.trainable, target).alias("found"))

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("ps", lambda p: F.concat(p.head, p.body, F.lit(END))), "").alias("rendered"),
        running_places(F.col("ps"), F.lit(0), place, "struct<turn:int,start:bigint,length:bigint>").alias("targets"),
    )


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn, in order from 0.

    Columns: ``conv_id``, ``example``, ``reply`` (the only trainable part), ``is_last`` and
    ``prompt`` (all text before the reply).  Turns after the last reply, or a
    conversation without one, give a last row with a null ``reply``, so that no turn
    is lost; it has nothing to train on.  Prompts repeat earlier turns."""
    whole = F.length("rendered").cast("long")
    last = F.element_at("targets", -1)
    covered = F.when(F.size("targets") == 0, F.lit(0)).otherwise(last.start + last.length + len(END))
    rest = F.struct(F.lit(None).cast("int").alias("turn"), whole.alias("start"), F.lit(None).cast("long").alias("length"))
    listed = conversations.select(
        "conv_id", "rendered", F.split("rendered", END_PATTERN).alias("turns"),
        F.when(covered < whole, F.array_append("targets", rest)).otherwise(F.col("targets")).alias("all"),
    )

    def example(target, i):
        # A turn is its head up to the first line break, and its text.
        said = let(F.get("turns", target.turn), lambda t: F.substring(t, F.instr(t, "\n") + 1, F.length(t)))
        return F.struct(i.alias("example"), said.alias("reply"), (i == F.size("all") - 1).alias("is_last"),
                        target.start.cast("int").alias("start"))

    examples = listed.select("conv_id", "rendered", F.inline(F.transform("all", example)))
    return examples.withColumn("prompt", F.substring(F.col("rendered"), F.lit(1), F.col("start"))).drop("rendered", "start")


def read_turns(formatted: Column) -> Column:
    """Parse a formatted text back into an array of (``role``, ``text``).

    The last turn may lack its end mark, as it does in prompt plus reply."""
    turns = F.filter(F.split(formatted, END_PATTERN), lambda t: t != "")

    def turn(t):
        body = F.substring(t, F.lit(len(START) + 1), F.length(t))
        role = F.substring_index(body, "\n", 1)
        return F.struct(_unescape_role(role).alias("role"),
                        unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read back, per conversation, what the examples hold.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line
    break of every turn), ``loss_chars`` and ``loss_sha256`` (all trainable
    text, unescaped, in order), ``formatted_chars`` (length of all examples),
    ``n_examples`` and ``examples_sha256`` (of the digests of all examples, prompt
    and reply, in order).

    Every example is made in full, but only its digest, length and reply are
    gathered, so memory doesn't grow with the repeated prompts."""
    text = F.concat("prompt", F.coalesce("reply", F.lit("")))
    examples = expand_replies(format_conversations(turns)).select("conv_id", "example", "reply", "is_last", text.alias("text"))
    read = examples.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sort_array(F.collect_list(F.struct("example", F.sha2("text", 256).alias("digest")))).alias("digests"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        # The last example holds all turns.
        F.max(F.when(F.col("is_last"), F.col("text"))).alias("whole"),
    )
    loss = F.array_join(F.transform("replies", lambda r: unescape(r.reply)), "")
    parsed = read.select(
        "conv_id", read_turns(F.col("whole")).alias("turns"),
        loss.alias("loss"), "formatted_chars", F.size("replies").cast("long").alias("n_examples"),
        F.sha2(F.array_join("digests.digest", ""), 256).alias("examples_sha256"),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples", "examples_sha256",
    )
