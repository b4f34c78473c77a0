"""Chat training examples from dialogues of several speakers.

Every participant gets the dialogue from its own point of view: its turns are
the assistant's and are trained on; all others are users with their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonfold.llm.text import saved

#: Turns of one row; a longer dialogue continues in further parts.
PART_TURNS = 64
#: Earlier turns that a further part repeats as context.
CONTEXT_TURNS = 16
#: Speakers that set the scene: shown to everybody, without a view of their own.
NARRATORS = ("system",)
UNNAMED = "unknown"


def render(
    turns: list[tuple[str | None, str | None]], viewer: str, narrators: tuple[str, ...] = NARRATORS, context: int = 0
):
    """The dialogue's text as ``viewer`` sees it, and the ranges of its own words (end exclusive).

    A range holds the viewer's text and the end mark, which a model must learn to write.
    The first ``context`` turns are shown but have no ranges.
    """
    text, own, at = [], [], 0
    for place, (speaker, words) in enumerate(turns):
        if speaker in narrators:
            head = f"<|{speaker}|>\n"
        elif speaker == viewer:
            head = "<|assistant|>\n"
        else:
            head = f"<|user name={speaker or UNNAMED}|>\n"
        body = f"{words or ''}<|end|>"
        if speaker == viewer and place >= context:
            own.append((at + len(head), at + len(head) + len(body)))
        text.append(f"{head}{body}\n")
        at += len(text[-1])
    return "".join(text), own


def _placed(rows: DataFrame, narrators: tuple[str, ...], part_turns: int) -> DataFrame:
    """``rows`` with each turn's place in its dialogue and the dialogue's last part.

    ``scene`` marks narrators' turns and ``nth`` numbers them. Turns are dealt into ranges by
    their order and counted there, so a dialogue of any length is spread over tasks.
    """
    ranged = saved(
        rows.repartitionByRange("id", "turn", "speaker", F.substring("text", 1, 32))
        .withColumn("range", F.spark_partition_id())
        .withColumn("scene", F.coalesce(F.col("speaker").isin(*narrators), F.lit(False)))
    )
    scenes = F.sum(F.col("scene").cast("long"))
    dialogue = Window.partitionBy("of")
    before = dialogue.orderBy("within").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.col("id").alias("of"), F.col("range").alias("within"))
        .agg(F.count("*").alias("n"), scenes.alias("scenes"))
        .withColumn("turns_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("scenes_before", F.coalesce(F.sum("scenes").over(before), F.lit(0)))
        .withColumn("last", F.floor((F.sum("n").over(dialogue) - 1) / part_turns))
    )
    order = Window.partitionBy("id", "range").orderBy("turn", "speaker", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("nth", F.coalesce(scenes.over(so_far), F.lit(0)))
        .join(starts, F.col("id").eqNullSafe(F.col("of")) & (F.col("range") == F.col("within")))
        .withColumn("place", F.col("place") + F.col("turns_before"))
        .withColumn("nth", F.col("nth") + F.col("scenes_before"))
        .select("id", "speaker", "text", "scene", "place", "nth", "last")
    )


def _parts(rows: DataFrame, narrators: tuple[str, ...], part_turns: int, context_turns: int) -> DataFrame:
    """(id, part, turns): each part's own turns after those it repeats, in the dialogue's order."""
    part = F.floor(F.col("place") / part_turns)
    placed = saved(_placed(rows, narrators, part_turns).withColumn("part", part))
    # A narrator's turn is among the latest ones until context_turns others have followed it.
    followed = placed.filter(F.col("scene") & (F.col("nth") >= 2 * context_turns)).select(
        F.col("id").alias("of"), (F.col("nth") - context_turns).alias("earlier"), F.col("part").alias("until")
    )
    # Other turns get numbers that match none, which spread them over tasks.
    number = F.when(F.col("scene"), F.col("nth")).otherwise(-1 - F.col("place"))
    near_end = F.col("place") % part_turns >= part_turns - context_turns
    until = F.when(F.col("scene"), F.coalesce("until", "last")).otherwise(
        F.least("last", F.col("part") + near_end.cast("long"))
    )
    return (
        placed.withColumn("number", number)
        .join(followed, F.col("id").eqNullSafe(F.col("of")) & (F.col("number") == F.col("earlier")), "left")
        .select("id", "place", "speaker", "text", F.explode(F.sequence("part", until)).alias("part"))
        .groupBy("id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "text"))).alias("turns"))
    )


def perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrators: tuple[str, ...] = NARRATORS,
    part_turns: int = PART_TURNS,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """(conversation, assistant, part, n_turns, text, trained) per participant and part of a dialogue.

    ``trained`` lists the character ranges of the participant's own turns. Turns go by
    number, then speaker and text; those without a number come first. Repeated rows are
    one turn. A speaker that is NULL is shown as a user named "unknown" and has no view.
    Parts hold at most ``part_turns`` turns, so a dialogue of any length is never gathered
    into one row; they are numbered from 0. Each later part first repeats, without training
    on them, the ``context_turns`` turns before it and the narrators' first and latest
    ``context_turns`` turns; ``n_turns`` does not count these.
    """
    rows = turns.select(
        F.col(conversation).alias("id"),
        F.col(turn).cast("long").alias("turn"),
        F.col(speaker).alias("speaker"),
        F.col(text).alias("text"),
    ).distinct()
    kind = dict(rows.dtypes)["id"]
    parts = _parts(rows, narrators, part_turns, context_turns)
    viewers = rows.filter(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators)).select(
        F.col("id").alias("of"), F.col("speaker").alias("viewer")
    ).distinct()
    views = parts.join(viewers, F.col("id").eqNullSafe(F.col("of"))).select("id", "part", "viewer", "turns")

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            turns = batch["turns"].to_pylist()
            talks = [[(t["speaker"], t["text"]) for t in own] for own in turns]
            context = [
                sum(t["place"] < part * part_turns for t in own)
                for part, own in zip(batch["part"].to_pylist(), turns)
            ]
            views = [render(t, v, narrators, n) for t, v, n in zip(talks, batch["viewer"].to_pylist(), context)]
            yield pa.RecordBatch.from_pydict(
                {
                    conversation: batch["id"],
                    "assistant": batch["viewer"],
                    "part": batch["part"],
                    "n_turns": pa.array([len(t) - n for t, n in zip(talks, context)], pa.int32()),
                    "text": pa.array([t for t, _ in views], pa.string()),
                    "trained": pa.array([[{"start": a, "end": b} for a, b in own] for _, own in views], ranges),
                }
            )

    return views.mapInArrow(
        rendered,
        f"`{conversation}` {kind}, assistant string, part long, n_turns int, text string, "
        "trained array<struct<start: int, end: int>>",
    )
