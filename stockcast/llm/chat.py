"""Reconstruct conversations from event logs and render them for training, using only Spark SQL."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.strings import substrings

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_ROLE_LABELS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    r"""Format of a turn: ``opening``, role label, ``separator``, text, ``closing`` and a newline.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    delimiter, as in ``<\/turn>``. Escaped text contains no delimiters, and removing the escape
    characters restores the original.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        for delimiter in (self.opening, self.separator, self.closing):
            overlaps = any(
                delimiter.startswith(delimiter[i:]) for i in range(1, len(delimiter))
            )
            if len(delimiter) < 2 or "\\" in delimiter or overlaps:
                raise ValueError(
                    f"{delimiter!r} must have two characters or more, no backslash, "
                    "and no end that repeats its beginning"
                )

    def header(self, role: Column) -> Column:
        """Build the prefix of a turn. Standard roles are capitalised and others are escaped."""
        label = (
            F.when(role.isin(list(_ROLE_LABELS)), F.initcap(role))
            .when(role.isin(list(_ROLE_LABELS.values())), F.concat(F.lit("\\"), role))
            .otherwise(self.escape(role, self.separator))
        )
        return F.concat(F.lit(self.opening), label, F.lit(self.separator))

    def escape(self, text: Column, *extra_delimiters: str) -> Column:
        """Escape backslashes, ``opening``, ``closing`` and ``extra_delimiters`` in ``text``."""
        delimiters = (self.opening, self.closing, *extra_delimiters)
        patterns = [
            f"{re.escape(delim[0])}(?={re.escape(delim[1:])})" for delim in delimiters
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            content = F.substr(turn, F.lit(len(self.opening) + 1))
            label = F.substring_index(content, self.separator, 1)
            text = F.substr(content, F.length(label) + len(self.separator) + 1)
            is_standard_role = label.isin(list(_ROLE_LABELS.values()))
            role = F.when(is_standard_role, F.lower(label)).otherwise(
                self.unescape(label)
            )
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        turns = F.split(formatted, re.escape(f"{self.closing}\n"))
        return F.transform(F.array_remove(turns, ""), parse_turn)

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in ``loss_mask``."""
        return F.transform(
            substrings(formatted, loss_mask), lambda text: self.unescape(text)
        )


def replay_events(events: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Replay a log of ``conv_id, seq, turn, message_id, kind, role, text`` into final messages.

    Events apply in ``seq`` order: ``message``, ``edit`` and ``regenerate`` replace the text,
    ``delta`` appends to it, and ``delete`` removes the message until it is replaced again. The
    latest non-null role is used. Returns ``conv_id, part, turn, role, text``.

    The log is partitioned by conversation. Conversations longer than ``turns_per_part`` turns are
    split into parts that are replayed and rendered independently, to bound the data per task.

    Redelivered events are deduplicated. Ties on ``seq`` are ordered by kind, with deltas last, and
    then by text; a null ``seq`` sorts first. Null and unknown kinds are ignored. A null text or
    role becomes an empty string. Null ids and turns are grouped like any other value, and null
    turns form the null part. Other columns are ignored, and an empty log returns no messages.
    """
    message_key = [*_PART_KEY, "turn", "message_id"]
    step = F.struct(
        "seq",
        (F.col("kind") == DELTA).alias("appends"),
        "kind",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    message_window = Window.partitionBy(*message_key)
    last_reset = F.max(F.when(~F.col("step.appends"), F.col("step"))).over(
        message_window
    )
    last_role = F.max(F.when(F.isnotnull("role"), F.struct("seq", "role"))).over(
        message_window
    )
    # Drop superseded events before aggregating, so a group is no larger than its final text.
    return (
        events.filter(F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .select(*message_key, "seq", "kind", "role", "text")
        .repartition(*_PART_KEY)
        .withColumn("step", step)
        .select(
            *message_key,
            "step",
            last_reset.alias("reset"),
            last_role["role"].alias("role"),
        )
        .filter(f"reset IS NULL OR (step >= reset AND reset.kind != '{DELETE}')")
        .groupBy(*message_key, F.coalesce("role", F.lit("")).alias("role"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("step"))["text"], "").alias("text")
        )
        .drop("message_id")
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render the output of ``replay_events`` as ``conv_id, part, formatted, loss_mask``.

    Messages are ordered by turn, role and text, and duplicates are kept. To get a full
    conversation, concatenate its parts in order, null part last. ``loss_mask`` holds the ``start``
    and exclusive ``end`` of the text of each message whose role is in ``loss_roles``, as code point
    offsets within the part.

    Roles and texts may be empty; ``replay_events`` never leaves them null. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    footer = f"{template.closing}\n"
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("header") + F.length("body") + len(footer)).over(
        running_window
    ) - len(footer)
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    rendered_turn = F.struct(
        "end", F.concat("header", "body", F.lit(footer)).alias("piece")
    )
    return (
        messages.withColumns(
            {
                "header": template.header(F.col("role")),
                "body": template.escape(F.col("text")),
            }
        )
        .withColumn("end", end.cast("int"))
        .groupBy(*_PART_KEY)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(rendered_turn))["piece"], ""
            ).alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role").isin(list(loss_roles)), span))
            ).alias("loss_mask"),
        )
    )
