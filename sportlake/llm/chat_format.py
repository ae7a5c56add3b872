"""Chat formatting: turns of any known record layout, written in one template and read back.

A table's nested field paths are hashed into a fingerprint of its schema, which
selects a declarative mapping to canonical turns (conv_id, turn, role, text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

CANONICAL = ("conv_id", "turn", "role", "text")
#: Known layouts: the field paths that make one up, and the turns as SQL over them. A row of turns needs no unpacking.
LAYOUTS = {
    ("conv_id", "role", "text", "turn"): None,
    ("conv_id", "messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conv_id", "conversations[].from", "conversations[].value"): (
        "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))"
    ),
    ("conv_id", "prompt", "response"): "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))",
    ("conv_id", "input", "instruction", "output"): (
        "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))"
    ),
}
ASSISTANT = "assistant"
#: Every control string of the template starts with "<"; so do or with "[" those of other common templates.
OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: Characters that texts may not hold as they are; "&" comes first when escaping and last when reading back.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def field_paths(kind: DataType, at: str = "") -> Iterator[str]:
    """Paths of all leaf fields; the elements of an array are written []."""
    if isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{at}[]")
    elif isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)
    else:
        yield at


def fingerprint(paths: Iterator[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def _turns_by_row(layouts: list[tuple[str, ...]]) -> Column:
    """The turns of each row, as an array of (turn, role, text), by the layout whose fields the row fills.

    The hash of the paths filled in the row selects the layout. A row that fills only
    part of a layout's fields is read by the layout of which it fills most.
    """
    there = lambda path: F.col(path.split("[")[0].split(".")[0]).isNotNull() | F.lit(path == "conv_id")
    known = sorted({path for paths in layouts for path in paths})
    filled = F.sha2(F.concat_ws("\n", *(F.when(there(path), path) for path in known)).cast("binary"), 256)

    def unpacked(paths: tuple[str, ...]) -> Column:
        turns = LAYOUTS[paths]
        if turns is None:
            return F.array(F.struct(F.col("turn").cast("int").alias("turn"), "role", "text"))
        return F.transform(F.expr(turns), lambda said, i: F.struct(i.alias("turn"), said.role.alias("role"), said.text.alias("text")))

    shares = {paths: sum(there(path).cast("int") for path in paths if path != "conv_id") for paths in layouts}
    most = F.greatest(*shares.values())
    exact = [F.when(filled == fingerprint(paths), unpacked(paths)) for paths in layouts]
    return F.coalesce(*exact, *(F.when((share == most) & (most > 0), unpacked(paths)) for paths, share in shares.items()))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) of a table in one or more of the known LAYOUTS.

    Fields that no layout knows are ignored. In a table that unites several layouts, each
    row is read by its own, and a row that fills no layout's fields has no turns. If no
    layout fits the table, ValueError names the fields found.
    """
    there = set(field_paths(records.schema))
    fitting = sorted((paths for paths in LAYOUTS if there.issuperset(paths)), key=len, reverse=True)
    if not fitting:
        raise ValueError(f"no layout fits the fields {sorted(there)}")
    if len(fitting) > 1:
        return records.select("conv_id", F.inline(_turns_by_row(fitting)))
    turns = _BY_FINGERPRINT[fingerprint(fitting[0])]
    if turns is None:
        return records.select(*CANONICAL)
    return records.select("conv_id", F.posexplode(F.expr(turns)).alias("turn", "said")).select("conv_id", "turn", "said.role", "said.text")


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id and `formatted`, its turns in the template.

    Takes canonical turns. They go by turn, then role, then text; a null turn comes
    first, and a null role or text is empty. Control strings inside roles and texts
    are escaped. Turns without conv_id form a conversation of their own.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    written = lambda t: F.concat(F.lit(OPEN), escaped(t.role), F.lit(BODY), escaped(t.text), F.lit(CLOSE))
    return turns.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(turn)), written), "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text, loss).

    `loss` is the loss mask: true for what the assistant says.
    """
    parts = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda x: x != "")

    def turn(part: Column) -> Column:
        role = unescaped(F.substring_index(F.substring(part, len(OPEN) + 1, 2**30), BODY, 1))
        return F.struct(role.alias("role"), unescaped(F.substring_index(part, BODY, -1)).alias("text"), (role == ASSISTANT).alias("loss"))

    return F.transform(parts, turn)


def digests(formatted: DataFrame) -> DataFrame:
    """Count and digest what a formatted table gives when it is read back."""
    sha = lambda x: F.sha2(x.cast("binary"), 256)
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t.loss), lambda t: t.text), "")
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learnt", learnt)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            sha(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            sha(F.col("learnt")).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
