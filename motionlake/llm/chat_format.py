"""Render chat records of many layouts with one template.

Instruction data comes as prompt and response, as instruction, input and output,
or as lists of messages under several names.  The set of nested field paths of a
record, hashed, is the fingerprint that selects a declarative mapping; the
mapping turns the record into turns of a role and a text, and the template marks
turns and says which characters a model is trained on.

Texts may contain the template's own control strings.  They are broken up by a
backslash after their first character; where backslashes already stand there, one
more is added, so the change can always be undone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
# First character, then the rest of every control string that a text may not contain as it is.
_FIRST = "([<\\[])"
_REST = "(\\|im_start\\|>|\\|im_end\\|>|\\|endoftext\\|>|/?s>|/?INST\\]|</?SYS>>)"
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    Either ``turns`` names a list whose elements have the fields ``role`` and
    ``text``, or ``fields`` gives (role, field) pairs in order of speaking;
    ``optional`` fields make a turn only where they have a text.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def path_sets(self) -> list[tuple[str, ...]]:
        """Every set of field paths that a record of this layout can have."""
        if self.turns:
            return [(self.turns,), tuple(sorted((self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}")))]
        needed = [f for _, f in self.fields if f not in self.optional]
        return [tuple(sorted([*needed, *more])) for n in range(len(self.optional) + 1) for more in combinations(self.optional, n)]


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("conversations", "conversations", "from", "value"),
    Layout("prompt_response", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("prompt_completion", fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout("instruction", fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
    Layout("question_answer", fields=(("user", "question"), ("assistant", "answer"))),
)


def field_paths(record: Column) -> Column:
    """Paths of all fields of a variant, list elements as ``[]``: messages, messages[].role."""
    tokens = F.regexp_extract_all(F.schema_of_variant(record), F.lit("(OBJECT<|ARRAY<|>|`(?:[^`]|``)*`: |[^ <>,:`]+: )"), F.lit(1))
    text = F.lit("")
    start = F.struct(F.array(text).alias("above"), text.alias("here"), F.array().cast("array<string>").alias("paths"))

    def step(s: Column, token: Column) -> Column:
        path = F.concat(F.element_at(s["above"], -1), F.regexp_replace(token, "^`|`?: $", ""))
        opened = F.when(token == "ARRAY<", F.concat(s["here"], F.lit("[]"))).otherwise(s["here"])
        inner = F.when(opened == "", "").otherwise(F.concat(opened, F.lit(".")))
        return (
            F.when(token == ">", F.struct(F.slice(s["above"], 1, F.size(s["above"]) - 1).alias("above"), s["here"].alias("here"), s["paths"].alias("paths")))
            .when(token.isin("OBJECT<", "ARRAY<"), F.struct(F.concat(s["above"], F.array(inner)).alias("above"), opened.alias("here"), s["paths"].alias("paths")))
            .otherwise(F.struct(s["above"].alias("above"), path.alias("here"), F.concat(s["paths"], F.array(path)).alias("paths")))
        )

    return F.aggregate(tokens, start, step, lambda s: s["paths"])


def fingerprint(paths: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of those field paths that any layout uses; other fields do not matter."""
    used = sorted({p for layout in layouts for s in layout.path_sets() for p in s})
    return _hash(F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, used)))))


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def turns_of(record: Column, layout: Layout) -> Column:
    """The turns of a record that has this layout; null roles and texts are empty."""
    if layout.turns:
        kind = f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
        said = F.coalesce(F.try_variant_get(record, f"$.{layout.turns}", kind), F.array().cast(kind))
        roles = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        return F.transform(said, lambda t: F.struct(F.coalesce(roles[t[layout.role]], t[layout.role], F.lit("")).alias("role"), F.coalesce(t[layout.text], F.lit("")).alias("text")))
    value = {f: F.try_variant_get(record, f"$.{f}", "string") for _, f in layout.fields}
    turns = [(f, F.struct(F.lit(role).alias("role"), F.coalesce(value[f], F.lit("")).alias("text"))) for role, f in layout.fields]
    none = F.array().cast("array<struct<role:string,text:string>>")
    return F.concat(*(F.when(F.coalesce(value[f], F.lit("")) != "", F.array(t)).otherwise(none) if f in layout.optional else F.array(t) for f, t in turns))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"{_FIRST}(\\\\*){_REST}", "$1\\\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, f"{_FIRST}\\\\(\\\\*){_REST}", "$1$2$3")


def format_chats(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout``, ``formatted`` and ``segments`` to records given as a variant column.

    ``segments`` are the parts of the formatted text in order, each with ``loss``:
    true for exactly the assistant's texts.  A record that fits no layout, or is
    null, has null in all three; one without turns has an empty text.  A chat is
    one row here as in the result, so it has to fit one.
    """
    found = fingerprint(field_paths(F.col(record)), layouts)
    hashes = {layout: [_hash(F.array(*map(F.lit, s))) for s in layout.path_sets()] for layout in layouts}
    name = F.coalesce(*(F.when(found.isin(*h), F.lit(layout.name)) for layout, h in hashes.items()))
    out = records.withColumn("layout", name)
    turns = F.coalesce(*(F.when(F.col("layout") == layout.name, turns_of(F.col(record), layout)) for layout in layouts))
    # A role is one line of the template.
    role = lambda t: escaped(F.replace(F.replace(t["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.transform(
        turns,
        lambda t: F.array(
            part(F.concat(F.lit(TURN), role(t), F.lit("\n")), F.lit(False)),
            part(escaped(t["text"]), t["role"] == "assistant"),
            part(F.lit(END), F.lit(False)),
        ),
    )
    out = out.withColumn("segments", F.flatten(segments))
    return out.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def turns_read_back(formatted: Column) -> Column:
    """The turns of a formatted text: role and text as they were before."""
    said = F.filter(F.split(formatted, "<\\|im_end\\|>\n"), lambda t: t != "")
    plain = lambda r: F.replace(F.replace(unescaped(r), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    body = lambda t: F.substring(t, len(TURN) + 1, F.length(t))
    return F.transform(
        said,
        lambda t: F.struct(
            plain(F.substring_index(body(t), "\n", 1)).alias("role"),
            unescaped(F.regexp_replace(body(t), "^[^\n]*\n", "")).alias("text"),
        ),
    )


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
