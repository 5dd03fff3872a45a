"""Turns chat records of different layouts into one training format.

Records are VARIANT values, as ``try_parse_json`` gives for lines of JSON. Which of the
known nested fields a record has is hashed to a fingerprint, and the fingerprint selects
the layout's mapping; a further layout is one more entry of ``LAYOUTS``.

The result is a list of segments: joined, they are the text to train on, and each tells
if its text counts for the loss. A turn reads

    ### user:
    What the user says.
    </turn>

Control strings inside a text get a backslash more than they have, so reading a
formatted text back gives every turn exactly as it was.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.tables import read_table

CONTROL = r"(\\*+(?:### |</turn>))"
TURN_END = "\n</turn>\n"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: either one field per turn (``turns``: role and
    field), or a list of turns with a role and a text each. ``names`` translates roles."""

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    list: str = ""
    role: str = ""
    text: str = ""
    names: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return sorted([f for _, f in self.turns] or [f"{self.list}[].{self.role}", f"{self.list}[].{self.text}"])


LAYOUTS = (
    Layout("prompt", turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout("response", turns=(("user", "prompt"), ("assistant", "response"))),
    Layout("question", turns=(("user", "question"), ("assistant", "answer"))),
    Layout("instruction", turns=(("user", "instruction"), ("assistant", "output"))),
    Layout("system instruction", turns=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
    Layout("messages", list="messages", role="role", text="content"),
    Layout("shared", list="conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"}),
)


def _members(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "array<variant>")


def _has(record: Column, path: str) -> Column:
    """Whether the record has the nested field, with JSON's null for a value too."""
    outer, inside, inner = path.partition("[].")
    if not inside:
        return F.try_variant_get(record, f"$.{outer}", "variant").isNotNull()
    return F.exists(_members(record, outer), lambda x: F.try_variant_get(x, f"$.{inner}", "variant").isNotNull())


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the fields that the record has, of all those that layouts name."""
    known = sorted({p for layout in layouts for p in layout.paths()})
    return F.xxhash64(F.concat_ws(",", *(F.when(_has(record, p), F.lit(p)) for p in known)))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(record: Column, layout: Layout) -> Column:
    if layout.turns:
        return F.array(*(_turn(F.lit(role), F.try_variant_get(record, f"$.{f}", "string")) for role, f in layout.turns))

    def read(x: Column) -> Column:
        role = F.try_variant_get(x, f"$.{layout.role}", "string")
        named = role
        for theirs, ours in layout.names.items():
            named = F.when(role == theirs, F.lit(ours)).otherwise(named)
        return _turn(named, F.try_variant_get(x, f"$.{layout.text}", "string"))

    return F.transform(_members(record, layout.list), read)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)" + CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\" + CONTROL, "$1")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conversation of a table of turns (``conv_id, turn, role, text``):
    ``conv_id`` and ``record``, in the layout "messages".

    Turns without a number come first; equal numbers are ordered by role, then text. A
    repeated row is a repeated turn.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.to_variant_object(
            F.struct(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))).alias("messages"))
        ).alias("record"),
    )


def format_chats(
    records: DataFrame, id_column: str = "conv_id", record_column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS
) -> DataFrame:
    """Per record: its id, ``layout`` and ``segments`` (``text``, and ``learn`` for the
    texts of assistant turns).

    A missing role or text is an empty one. NULL records and those whose fields fit no
    layout have a NULL layout and no segments. Fields that no layout names don't matter.
    """
    record = F.col("record")
    known = records.select(records[id_column], records[record_column].alias("record")).withColumn("key", fingerprint(record, layouts))
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        fits = F.col("key") == F.xxhash64(F.lit(",".join(layout.paths())))
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, _turns(record, layout)).otherwise(turns)

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def write(t: Column) -> Column:
        # Encoded, a role holds neither line breaks nor colons.
        head = F.concat(F.lit("### "), F.url_encode(t["role"]), F.lit(":\n"))
        return F.array(
            segment(head, F.lit(False)), segment(escape(t["text"]), t["role"] == "assistant"), segment(F.lit(TURN_END), F.lit(False))
        )

    return known.select(id_column, name.alias("layout"), F.flatten(F.transform(turns, write)).alias("segments"))


def joined(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Turns (``role``, ``text``) of a formatted text."""
    parts = F.split(formatted, TURN_END, -1)

    def read(part: Column) -> Column:
        head = F.substring_index(part, ":\n", 1)
        text = F.substring(part, F.length(head) + 3, F.length(part))
        return F.struct(F.url_decode(F.substring(head, 5, F.length(head))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), read)


def read_loss(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def report_chats(records: DataFrame) -> DataFrame:
    """What reading the formatted records back gives: turns and the text under the loss
    as counts and digests, and the length of the formatted text."""
    formatted = format_chats(records).select(
        "conv_id", joined(F.col("segments")).alias("formatted"), read_loss(F.col("segments")).alias("loss")
    )
    turns = formatted.select("conv_id", "formatted", "loss", read_turns(F.col("formatted")).alias("turns"))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_formatting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation formatted for training."""
    return format_chats(conversation_records(read_table(spark, data_dir, "conversations")))
