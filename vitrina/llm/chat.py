"""Conversations as training examples from every participant's point of view.

For each speaker of a conversation the dialogue is rendered with that speaker
as the assistant and all others as named users.  Only the assistant's words
are to be learnt; ``learnt`` gives their places in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.ids import assign_ids


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text", narrator: str = "system", messages_per_part: int = 64) -> DataFrame:
    """(conversation, assistant, part, n_messages, text, learnt) for every speaker of every conversation.

    Messages go in the order of ``turn``, then speaker and text; rows repeated
    exactly count once.  The ``narrator`` speaks in every example but is
    nobody's point of view, so a conversation of the narrator alone gives no
    example.  A null speaker is called ``unknown`` and a null text is empty.
    Marks of the chat format inside a text or a name are broken up by a space.  Long
    conversations come in parts of ``messages_per_part`` messages; joined in
    order they give the whole dialogue.  When the narrator opens a conversation,
    that message also heads every later part, where ``n_messages`` leaves it out.

    ``learnt`` lists (start, length) in characters of what the assistant says.
    """
    def plain(value: Column) -> Column:
        return F.regexp_replace(value, r"<\|(im_start|im_end)\|>", "<| $1 |>")

    said = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        plain(F.regexp_replace(F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")), r"\s+", " ")).alias("speaker"),
        plain(F.coalesce(text, F.lit(""))).alias("text")).distinct()
    # Numbered over all conversations, so that no conversation has to be sorted by one task.
    numbered = assign_ids(said, ["conversation", "turn", "speaker", "text"], 0, "number")
    ends = numbered.groupBy("conversation").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    same = F.col("conversation").eqNullSafe(F.col("c"))

    def part_of(number):
        return F.floor((F.col(number) - F.col("first")) / messages_per_part).cast("int")

    opening = (F.col("number") == F.col("first")) & (F.col("speaker") == narrator)
    parts = numbered.join(ends.withColumnRenamed("conversation", "c"), same) \
        .withColumn("own", part_of("number")) \
        .withColumn("part", F.explode(F.when(opening, F.sequence(F.lit(0), part_of("last"))).otherwise(F.array("own")))) \
        .groupBy("conversation", "part").agg(
            F.count_if(F.col("own") == F.col("part")).cast("int").alias("n_messages"),
            F.sort_array(F.collect_list(F.struct("number", "speaker", "text"))).alias("messages"))
    speakers = said.filter(F.col("speaker") != narrator) \
        .select(F.col("conversation").alias("c"), F.col("speaker").alias("assistant")).distinct()

    def render(done, message):
        mine = message["speaker"] == F.col("assistant")
        role = F.when(mine, "assistant").when(message["speaker"] == narrator, "system") \
            .otherwise(F.concat(F.lit("user name="), message["speaker"]))
        head = F.concat(done["text"], F.lit("<|im_start|>"), role, F.lit("\n"))
        learnt = F.when(mine, F.array(F.struct(F.length(head).alias("start"),
                                               F.length(message["text"]).alias("length"))))
        return F.struct(F.concat(head, message["text"], F.lit("<|im_end|>\n")).alias("text"),
                        F.concat(done["learnt"], F.coalesce(learnt, nothing)).alias("learnt"))

    nothing = F.array().cast("array<struct<start: int, length: int>>")
    whole = F.aggregate("messages", F.struct(F.lit("").alias("text"), nothing.alias("learnt")), render)
    return parts.join(speakers, same).select(
        F.col("conversation").alias(conversation), "assistant", "part", "n_messages",
        whole.alias("example")).select(conversation, "assistant", "part", "n_messages", "example.text", "example.learnt")
