"""Chat formatting: records of many layouts become canonical turns and training text.

The nested field paths of a record are hashed into its fingerprint. For every
fingerprint that occurs, the most specific layout found among its paths is chosen
once, and records look up by their fingerprint which declarative mapping turns them
into (role, text) turns. Adding a layout means adding a line to ``LAYOUTS``. All
steps are DataFrame expressions.

The template marks each turn with control strings. Where a text holds such a
string, or another one that chat models treat as control, a backslash is put
inside it; texts are read back exactly by taking it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import written

LAYOUTS: dict[tuple[str, ...], str] = {
    ("$.role", "$.text"): "array(struct({$.role} as role, {$.text} as text))",
    ("$.role", "$.content"): "array(struct({$.role} as role, {$.content} as text))",
    ("$.messages[0].role", "$.messages[0].content"): "transform(variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'), m -> struct(m.role as role, m.content as text))",
    ("$.conversations[0].from", "$.conversations[0].value"): "transform(variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'), m -> struct(m.`from` as role, m.value as text))",
    ("$.prompt", "$.response"): "array(struct('user' as role, {$.prompt} as text), struct('assistant' as role, {$.response} as text))",
    ("$.prompt", "$.completion"): "array(struct('user' as role, {$.prompt} as text), struct('assistant' as role, {$.completion} as text))",
    ("$.instruction", "$.output"): "array(struct('user' as role, {$.instruction} as text), struct('assistant' as role, {$.output} as text))",
    ("$.instruction", "$.input", "$.output"): "array(struct('user' as role, concat_ws('\n\n', {$.instruction}, nullif({$.input}, '')) as text), struct('assistant' as role, {$.output} as text))",
}
"""Field paths of each known layout, and the turns made of them; {path} reads a string."""

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
"""Other names of roles."""

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL = r"([<\[])({0})(\||/?s>|/?INST\]|/?SYS>)"
"""An opening bracket, backslashes, and what would complete a control string."""


def escape(text: Column) -> Column:
    """Put one more backslash into everything that is a control string but for its backslashes."""
    return F.regexp_replace(text, _CONTROL.format(r"\\*"), r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)", "$1$2$3")


def field_paths(record: Column) -> Column:
    """The sorted paths of a variant record's fields, and of those of the first object in each list; null for what is no object."""
    fields = lambda value, path: F.try_variant_get(value, F.lit(path), "map<string,variant>")
    inner = lambda field: F.transform(F.map_keys(fields(field.value, "$[0]")), lambda key: F.concat(F.lit("$."), field.key, F.lit("[0]."), key))
    paths = F.transform(F.map_entries(fields(record, "$")), lambda field: F.coalesce(inner(field), F.array(F.concat(F.lit("$."), field.key))))
    return F.array_sort(F.flatten(paths))


def fingerprint(paths: Column) -> Column:
    """Hash of a record's field paths."""
    return F.xxhash64(paths)


def chosen_layouts(shapes: DataFrame) -> DataFrame:
    """Number in ``LAYOUTS`` of the layout for each fingerprint: of those with all paths present the one with most, the first of several."""
    layouts = sorted(enumerate(LAYOUTS), key=lambda layout: -len(layout[1]))
    fits = lambda paths: F.size(F.array_except(F.array(*map(F.lit, paths)), "paths")) == 0
    known = shapes.groupBy("record_fingerprint").agg(F.any_value("paths").alias("paths"))
    return known.select("record_fingerprint", F.coalesce(*[F.when(fits(paths), F.lit(n)) for n, paths in layouts]).alias("record_layout"))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Replace a variant column by ``turns``, an array of (role, text), null for an unknown layout.

    Null roles and texts become empty, roles are given their usual names, and
    fields outside the record's layout are ignored.
    """
    rows = records.withColumn("record", F.col(record)).withColumn("record_fingerprint", fingerprint(field_paths(F.col("record"))))
    shapes = records.select(field_paths(F.col(record)).alias("paths"))
    rows = rows.join(written(chosen_layouts(shapes.withColumn("record_fingerprint", fingerprint(F.col("paths"))))), "record_fingerprint", "left")
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for n, (paths, mapping) in enumerate(LAYOUTS.items()):
        for path in paths:
            mapping = mapping.replace("{" + path + "}", f"variant_get(record, '{path}', 'string')")
        turns = F.when(F.col("record_layout") == n, F.expr(mapping)).otherwise(turns)
    role = lambda t: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), t.role), t.role, F.lit(""))
    named = F.transform("turns", lambda t: F.struct(role(t).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    return rows.withColumn("turns", turns).withColumn("turns", named).drop("record", "record_fingerprint", "record_layout")


def join_turns(rows: DataFrame, conversation: str, order: str) -> DataFrame:
    """One row per conversation from rows that each hold some turns, in the order of ``order``.

    Rows of equal order follow each other by their turns' roles and texts; repeated
    rows are all kept, null orders come first. Rows with null turns add none; where
    all are null, so is the result. A conversation is one training text,
    so its own turns meet in one row.
    """
    parts = F.array_sort(F.collect_list(F.struct(F.col(order).isNotNull().alias("ordered"), F.col(order).alias("place"), "turns")))
    known = F.filter(F.transform(parts, lambda p: p.turns), lambda t: t.isNotNull())
    return rows.groupBy(conversation).agg(F.when(F.size(known) > 0, F.flatten(known)).alias("turns"))


def format_chats(chats: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text, and ``segments``, its parts with whether they are trained on.

    Only what an assistant says is trained on, not the marks around it.
    """
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    turn = lambda t: F.array(
        part(F.concat(F.lit(START), F.url_encode(t.role), F.lit("\n")), F.lit(False)),
        part(escape(t.text), t.role == "assistant"),
        part(F.lit(END), F.lit(False)),
    )
    with_parts = chats.withColumn("segments", F.flatten(F.transform("turns", turn)))
    return with_parts.withColumn("formatted", F.array_join("segments.text", ""))


def read_chats(formatted: Column) -> Column:
    """The turns that a training text was made of."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    role = lambda p: F.substring_index(p, "\n", 1)
    whole = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.regexp_replace(p, r"^<\|im_start\|>", ""))
    return F.transform(whole, lambda p: F.struct(F.url_decode(role(p)).alias("role"), unescape(F.substring(p, F.length(role(p)) + 2, F.length(p))).alias("text")))


def trained_text(segments: Column) -> Column:
    """What a model is trained to say: the unescaped text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.trained), lambda s: unescape(s.text)), "")
