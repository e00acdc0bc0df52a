"""Converts reply trees into training conversations using only DataFrame operations.

Each turn is serialized as ``<turn>role<says>text</turn>`` plus a newline. In roles and texts, ``&`` and
``<`` are escaped, as is ``###``, which starts a turn in other common templates. This prevents text
from being mistaken for a turn and makes parsing lossless.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    every,
    explode,
    inline,
    least,
    lit,
    nullif,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from linkloom.llm.tables import keep, skew_safe_join, with_join_hint
from linkloom.sources.scratch import StoredTable, discard

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
ESCAPES = {"&": "&amp;", "<": "&lt;", "###": "&hashes;"}


def format_conversation_trees(
    messages: DataFrame, branches: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation as one text per path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A
    path's ``score`` is the sum over its messages. Ties go to the longer path, then to the
    lower ``leaf_id``. Returns ``conv_id``, ``branch`` (1-based), ``leaf_id``, ``score``,
    ``text`` and ``loss_mask``: the 0-based ``start`` and the ``length``, in UTF-8 bytes, of each
    message body from ``loss_role``.

    A message with a null or missing parent is a root. Messages in a cycle and their descendants are
    dropped. Null roles and texts default to empty, null scores default to 0, and null is a valid id.
    Duplicate ids resolve to the minimum (parent, score) and the minimum (role, text). Texts and
    paths are never truncated, other columns are ignored, and empty input produces empty output.
    """
    contents = messages.select(
        _node_key("message_id").alias("node"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    path_messages = contents.join(
        with_join_hint(best_paths(messages, branches)), "node"
    ).repartition("path")
    score = F.max("score").alias("score")
    turns = path_messages.groupBy("path", "height").agg(
        score, F.min(struct("role", "text")).alias("turn")
    )
    turn_parts = turns.select(
        "path",
        "score",
        (-col("height")).alias("position"),
        concat(lit(OPEN), escape(col("turn.role")), lit(SAYS)).alias("head"),
        escape(col("turn.text")).alias("body"),
        (col("turn.role") == loss_role).alias("is_learned"),
    )
    length = octet_length("body")
    end = F.sum(octet_length("head") + length + len(CLOSE)).over(
        Window.partitionBy("path").orderBy("position")
    )
    span = struct(
        (end - len(CLOSE) - length).cast("int").alias("start"), length.alias("length")
    )
    formatted_turn = struct(
        "position", concat("head", "body", lit(CLOSE)).alias("text")
    )
    with_spans = turn_parts.select(
        "path",
        "score",
        formatted_turn.alias("turn"),
        when(col("is_learned"), span).alias("span"),
    )
    conversations = with_spans.groupBy("path").agg(
        score,
        array_join(sort_array(collect_list("turn"))["text"], "").alias("text"),
        sort_array(collect_list("span")).alias("loss_mask"),
    )
    return conversations.select("path.*", "score", "text", "loss_mask")


def best_paths(messages: DataFrame, branches: int) -> StoredTable:
    """Return one row per message ``node`` on each top ``path``, with its ``height`` and the path's ``score``.

    Uses binary lifting: each self-join doubles the distance to a message's known ancestor, so a tree of
    depth d needs log d joins. Paths are rebuilt from the top leaves using every combination of those jumps.
    """
    levels = _ancestor_levels(messages)
    leaves = reduce(DataFrame.union, (level.frame for level in levels)).where(
        "is_leaf AND ancestor IS NULL"
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("score"), desc("length"), "node"
    )
    top_leaves = leaves.withColumn("branch", F.row_number().over(rank_window)).where(
        col("branch") <= branches
    )
    path = struct("node.conv_id", "branch", col("node.message_id").alias("leaf_id"))
    paths = top_leaves.select(
        path.alias("path"), "score", "node", lit(0).alias("height")
    )
    for power, level in reversed(list(enumerate(levels[:-1]))):
        jump_table = StoredTable(
            level.frame.select("node", "ancestor").dropna(),
            {"rows": level.metrics["open"]},
        )
        current = struct("node", "height")
        ancestor = struct(
            col("ancestor").alias("node"), (col("height") + 2**power).alias("height")
        )
        path_nodes = when(col("ancestor").isNull(), array(current)).otherwise(
            array(current, ancestor)
        )
        paths = paths.join(with_join_hint(jump_table), "node", "left").select(
            "path", "score", inline(path_nodes)
        )
    result = keep(paths, levels[0].rows)
    discard(*levels)
    return result


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to messages that each reply to the previous row.

    Every row becomes a turn, including duplicates. Rows are ordered by ``turn`` (nulls last), then by
    role and text.
    """
    tiebreakers = (coalesce(name, lit("")) for name in ("role", "text"))
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), *tiebreakers)
    )
    numbered = turns.select(
        "conv_id",
        row_number.alias("message_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )
    return numbered.withColumn("parent_id", nullif(col("message_id") - 1, lit(0)))


def escape(text: Column) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), ESCAPES.items(), text
    )


def unescape(text: Column) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair[::-1])),
        reversed(ESCAPES.items()),
        text,
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add the parsed ``turns`` (role, text) and the ``loss_text`` selected by the loss mask, both unescaped."""

    def parse_turn(formatted: Column) -> Column:
        role = substring_index(substring_index(formatted, SAYS, 1), OPEN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(formatted, SAYS, -1)).alias("text"),
        )

    def extract_span(span: Column) -> Column:
        return unescape(
            substring("bytes", span["start"] + 1, span["length"]).cast("string")
        )

    # Passing the bytes through a generator (explode) makes Spark copy them once instead of once per span.
    with_bytes = conversations.withColumn(
        "bytes", explode(array(col("text").cast("binary")))
    )
    turns = transform(array_remove(split("text", CLOSE), ""), parse_turn)
    loss_text = array_join(transform("loss_mask", extract_span), "")
    return with_bytes.withColumns({"turns": turns, "loss_text": loss_text}).drop(
        "bytes"
    )


def _node_key(id_column: str) -> Column:
    return struct("conv_id", col(id_column).alias("message_id"))


def _ancestor_levels(messages: DataFrame) -> list[StoredTable]:
    """Build the binary lifting tables, where level j holds each message's ``ancestor`` 2^j steps up.

    ``length`` and ``score`` cover the path up to but excluding that ancestor. A message whose path reaches its
    root has a null ancestor and is omitted from later levels. A missing parent gets a placeholder row of length 0.
    """
    parent = when(col("parent_id").isNotNull(), _node_key("parent_id"))
    link = struct(
        parent.alias("ancestor"),
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
    )
    message_row = struct(_node_key("message_id").alias("node"), link.alias("link"))
    parent_row = struct(parent.alias("node"), lit(None).alias("link"))
    nodes = (
        messages.select(inline(array(message_row, parent_row)))
        .dropna(subset="node")
        .groupBy("node")
        .agg(
            F.min("link")["ancestor"].alias("ancestor"),
            least(count("link"), lit(1)).alias("length"),
            coalesce(F.min("link")["score"], lit(0.0)).alias("score"),
            every(col("link").isNotNull()).alias("is_leaf"),
        )
    )
    levels = [keep(nodes, open=count("ancestor"))]
    # If no message reaches its root in an iteration, only cycles remain.
    while 0 < (level := levels[-1]).metrics["open"] < level.rows:
        all_nodes = reduce(
            DataFrame.union,
            (prior.frame.where("ancestor IS NULL") for prior in levels[:-1]),
            level.frame,
        )
        ancestors = all_nodes.select(
            col("node").alias("ancestor"),
            struct("ancestor", "length", "score").alias("upper"),
        )
        unresolved = level.frame.where("ancestor IS NOT NULL")
        next_level = skew_safe_join(
            unresolved, StoredTable(ancestors, levels[0].metrics), "ancestor"
        ).selectExpr(
            "node",
            "upper.ancestor",
            "length + upper.length AS length",
            "score + upper.score AS score",
            "is_leaf",
        )
        levels.append(keep(next_level, levels[0].rows, open=count("ancestor")))
    return levels
