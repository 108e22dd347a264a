"""Bring chat records of different layouts into one training format, in SQL functions only.

A record is a JSON text.  The names of its nested fields, hashed, identify its
layout; each known layout has a mapping that reads its turns.  Turns are
written as ``<turn ROLE>TEXT</turn>`` lines.  Inside roles and texts the
characters ``\\``, ``<`` and ``>`` are written ``\\s``, ``\\l`` and ``\\g``, so
no text can open or close a turn, and reading restores it exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
CLOSE = "</turn>\n"
ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))
#: Scalar types as they follow a field's name in a schema text.
SCALAR = ": (STRING|VOID|BOOLEAN|BIGINT|DOUBLE|DECIMAL\\([0-9,]+\\))"
#: Names that layouts use for the roles of the canonical turns.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
#: Lets JSON texts have any length; without it they end at 20 million characters.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
#: Every string of a JSON text, with its first 20 characters as group 1.  No field name of a layout is as long.
JSON_STRING = r'("(?:[^"\\]|\\u[0-9a-fA-F]{4}|\\.){0,20}+)(?:[^"\\]++|\\.)*+"'

#: Reads a record's field, given its name and type.
Reader = Callable[[str, str], Column]


def field(read: Reader, name: str) -> Column:
    return F.coalesce(read(name, "string"), F.lit(""))


def turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def turn_list(name: str, role: str, text: str) -> Callable[[Reader], Column]:
    """Turns from an array of objects with a role and a text field."""
    def turns(read: Reader) -> Column:
        return F.transform(read(name, f"array<struct<`{role}`:string,`{text}`:string>>"), lambda x: F.struct(
            F.coalesce(x[role], F.lit("")).alias("role"), F.coalesce(x[text], F.lit("")).alias("text")))
    return turns


def renamed_roles(turns: Column) -> Column:
    def role(name: Column) -> Column:
        for old, new in ROLE_NAMES.items():
            name = F.when(name == old, new).otherwise(name)
        return name
    return F.transform(turns, lambda x: F.struct(role(x["role"]).alias("role"), x["text"].alias("text")))


#: Layouts by their field names, written as the schema text without scalar types.
LAYOUTS: dict[str, Callable[[Reader], Column]] = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": turn_list("messages", "role", "content"),
    "OBJECT<messages: ARRAY<VOID>>": lambda read: F.array().cast(TURNS),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>":
        lambda read: renamed_roles(turn_list("conversations", "from", "value")(read)),
    "OBJECT<completion, prompt>":
        lambda read: F.array(turn("user", field(read, "prompt")), turn("assistant", field(read, "completion"))),
    "OBJECT<instruction, output>":
        lambda read: F.array(turn("user", field(read, "instruction")), turn("assistant", field(read, "output"))),
    "OBJECT<instruction, output, system>":
        lambda read: F.array(turn("system", field(read, "system")), turn("user", field(read, "instruction")),
                               turn("assistant", field(read, "output"))),
}


def layout_fingerprint(record: Column) -> Column:
    """Hash of a record's nested field names; types and the order of fields do not matter."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), SCALAR, ""))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Replace the JSON column ``record`` by ``turns``, an array of role and text, and ``problem``.

    Null fields read as empty text.  Records that are null, not valid JSON or of
    an unknown layout get null turns; ``problem`` says why a record that is not
    null has none.

    A variant holds 128 MB and texts of 20 million characters.  Larger records
    are read as text, and their layout is taken from a copy with short texts.
    """
    failed = F.when(F.col("variant").isNull(), F.col("record"))
    outline = F.when(F.col("fields").isNotNull(), F.regexp_replace("record", JSON_STRING, '$1"'))
    read = (records.withColumn("variant", F.try_parse_json("record"))
            .withColumn("fields", F.from_json(failed, "map<string,string>", ANY_LENGTH))
            .withColumn("layout", layout_fingerprint(F.coalesce("variant", F.try_parse_json(outline)))))

    def from_variant(name: str, kind: str) -> Column:
        return F.variant_get("variant", f"$.{name}", kind)

    def from_fields(name: str, kind: str) -> Column:
        text = F.col("fields")[name]
        return text if kind == "string" else F.from_json(text, kind, ANY_LENGTH)

    turns = F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        found = F.when(F.col("variant").isNotNull(), mapping(from_variant).cast(TURNS)).otherwise(mapping(from_fields).cast(TURNS))
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(layout)), found).otherwise(turns)
    problem = (F.when(F.col("record").isNull() | F.col("turns").isNotNull(), None)
               .when(F.col("variant").isNull() & F.col("fields").isNull(), "not valid JSON").otherwise("unknown layout"))
    return read.withColumn("turns", turns).withColumn("problem", problem).drop("record", "variant", "fields", "layout")


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def formatted(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Replace ``turns`` by ``formatted`` text and ``loss_spans``.

    The spans are ``(start, end)`` in code points of the texts that the model
    shall learn to write, without the marks around them.
    """
    written = turns.withColumn("turns", F.transform("turns", lambda x: F.struct(
        (x["role"] == learned_role).alias("learned"), F.concat(F.lit("<turn "), escaped(x["role"]), F.lit(">")).alias("open"),
        escaped(x["text"]).alias("text"))))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["open"])
        end = start + F.length(x["text"])
        span = F.when(x["learned"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct((end + len(CLOSE)).alias("at"), F.concat(state["spans"], span).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return written.select(
        *[F.col(f"`{c}`") for c in turns.columns if c != "turns"],
        F.array_join(F.transform("turns", lambda x: F.concat(x["open"], x["text"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text."""
    parts = F.filter(F.split(text, CLOSE), lambda x: x != "")
    end = lambda x: F.instr(x, ">")
    return F.transform(parts, lambda x: F.struct(
        unescaped(F.substring(x, F.lit(7), end(x) - 7)).alias("role"),
        unescaped(F.substring(x, end(x) + 1, F.length(x))).alias("text")))


def learned_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, restored and joined."""
    return unescaped(F.array_join(F.transform(spans, lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])), ""))


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from one row per turn, in order of ``turn``, nulls first.

    Repeated turn numbers all stay, ordered by role and text.  A null role or
    text counts as empty.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda x: F.struct(
        x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def format_summary(records: DataFrame) -> DataFrame:
    """Format ``conv_id, record`` rows and summarise what can be read back from the output."""
    output = formatted(canonical_turns(records))
    turns, learned = read_turns(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.array_join(F.transform(turns, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return output.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                         F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                         F.length("formatted").cast("long").alias("formatted_chars"))
