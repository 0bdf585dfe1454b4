"""Convert chat records in various JSON layouts to one template with a loss mask, in pure Spark SQL.

A record's nested field paths are hashed into a fingerprint, which selects a declarative mapping
to canonical turns. Paths use dots for nested fields and ``[]`` for array elements.

The template is ``<turn>ROLE<text>TEXT</turn>`` plus a newline. Control tokens in roles and texts
are escaped by adding a backslash after ``<``, even if already escaped; other content is unchanged.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    flatten,
    floor,
    length,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    sort_array,
    split,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from innledger.llm.expressions import let, prefix_scan

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


@dataclass(frozen=True)
class TurnMapping:
    """A rule for extracting one turn, or one turn per element of the array at ``each``.

    The text is the non-empty values at ``text_paths``, joined by blank lines. The role comes from
    ``role_path`` if set, otherwise ``role``. An ``optional`` turn is dropped if its text is empty.
    """

    text_paths: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    each: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        relative_paths = filter(None, (*self.text_paths, self.role_path))
        return {f"{self.each}.{path}" if self.each else path for path in relative_paths}


@dataclass(frozen=True)
class ChatLayout:
    """Turn mappings for one record schema. All paths are required except ``optional_paths``."""

    name: str
    turns: tuple[TurnMapping, ...]
    optional_paths: tuple[str, ...] = ()
    role_names: Mapping[str, str] = field(default_factory=dict)

    def path_sets(self) -> Iterator[frozenset[str]]:
        paths = frozenset().union(*(turn.paths() for turn in self.turns))
        required = paths.difference(self.optional_paths)
        for size in range(len(self.optional_paths) + 1):
            yield from map(required.union, combinations(self.optional_paths, size))


def _build_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    system = TurnMapping(("system",), "system", optional=True)
    turns = (
        system,
        TurnMapping(prompt_paths, "user"),
        TurnMapping((response_path,), "assistant"),
    )
    return ChatLayout(name, turns, ("system", "text", *prompt_paths[1:]))


LAYOUTS = (
    ChatLayout("turn_row", (TurnMapping(("text",), role_path="role"),)),
    ChatLayout("message_row", (TurnMapping(("content",), role_path="role"),)),
    ChatLayout(
        "message_parts",
        (TurnMapping(("message.content.parts[]",), role_path="message.author.role"),),
    ),
    ChatLayout(
        "messages",
        (
            TurnMapping(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
        optional_paths=("messages[].content", "messages[].content[].text", "prompt"),
    ),
    ChatLayout(
        "speakers",
        (TurnMapping(("value",), role_path="from", each="conversations[]"),),
        role_names={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    _build_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _build_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _build_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _build_prompt_response_layout("question_answer", ("question", "context"), "answer"),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Detect each record's layout and extract its canonical turns.

    ``records_df`` has ``conv_id``, ``position`` and ``record``, a JSON string of one or more turns.
    Returns ``conv_id``, ``position``, ``paths``, ``fingerprint``, ``layout`` and ``turns``.

    Fields not referenced by any layout are excluded from the fingerprint, and the first matching
    layout takes precedence. Null, malformed or unmatched records get null ``layout`` and
    ``turns``. Null roles and texts become empty strings.
    """
    layout_by_paths = {
        paths: layout.name
        for layout in reversed(layouts)
        for paths in layout.path_sets()
    }
    known_paths = lit(sorted(frozenset().union(*layout_by_paths)))
    entries = [
        (xxhash64(lit(" ".join(sorted(paths)))), lit(name))
        for paths, name in layout_by_paths.items()
    ]
    path_signature = array_join(sort_array(array_intersect("paths", known_paths)), " ")

    value = col("value")
    turns = [
        when(col("layout") == layout.name, _extract_turns(value, layout))
        for layout in layouts
    ]
    return (
        records_df.select(
            "conv_id", "position", "record", try_parse_json("record").alias("value")
        )
        .withColumn(
            "paths", _get_leaf_paths(value, regexp_count("record", lit(r"[\[{]")))
        )
        .withColumn("fingerprint", xxhash64(path_signature))
        .withColumn("layout", create_map(*chain(*entries))[col("fingerprint")])
        .withColumn("turns", coalesce(*turns))
        .drop("record", "value")
    )


def schema_inventory(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count records by ``paths`` and ``layout`` to help discover new schemas."""
    return normalize_turns(records_df, layouts).groupBy("paths", "layout").count()


def format_conversations(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    positions_per_part: int | None = None,
) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss spans.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` and the record count ``n_unmapped``.
    The spans (``start``, ``end``) cover only assistant text. Records are sorted by ``position``,
    nulls last, with ties broken by role and text; they are not deduplicated. Records with a null
    ``conv_id`` form one conversation. Unmapped records contribute no turns.

    Each conversation is a single value and must fit in one task's memory. For larger ones, set
    ``positions_per_part`` to build independent parts that concatenate, in order, to the same text.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(lit(OPEN), escape(turn["role"]), lit(TEXT)).alias("head")
        return struct(
            turn["role"].alias("role"), escape(turn["text"]).alias("body"), header
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(CLOSE)
        span = struct((end - length(turn["body"])).alias("start"), end.alias("end"))
        return when(turn["role"] == "assistant", span)

    position = col("position")
    part = (
        floor(position / positions_per_part)
        if positions_per_part
        else lit(0).cast("long")
    )
    sortable_record = struct(
        position.isNull(), position, transform("turns", render_turn).alias("turns")
    )
    sorted_records = sort_array(
        collect_list(when(col("layout").isNotNull(), sortable_record))
    )
    segments = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(CLOSE))
    )
    end_offsets = prefix_scan(transform(segments, lambda segment: length(segment)))
    return (
        normalize_turns(records_df, layouts)
        .groupBy("conv_id", part.alias("part"))
        .agg(
            flatten(sorted_records["turns"]).alias("turns"),
            count_if(col("layout").isNull()).alias("n_unmapped"),
        )
        .select(
            "conv_id",
            "part",
            array_join(segments, "").alias("text"),
            array_compact(zip_with("turns", end_offsets, get_loss_span)).alias(
                "loss_spans"
            ),
            "n_unmapped",
        )
    )


def escape(text: Column) -> Column:
    """Escape the template's control tokens in ``text``."""
    return regexp_replace(text, f"<{CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Unescape control tokens in ``text``. This is the exact inverse of ``escape``."""
    return regexp_replace(text, rf"<\\{CONTROL_TOKEN_LOOKAHEAD}", "<")


def parse_turns(conversation: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(parts: Column) -> Column:
        return struct(
            unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text")
        )

    segments = array_remove(split(conversation, CLOSE), "")
    return transform(
        segments, lambda segment: let(split(segment, f"{OPEN}|{TEXT}", 3), parse_turn)
    )


def _get_leaf_paths(value: Column, max_depth: Column) -> Column:
    """Return the sorted, distinct leaf paths. ``max_depth`` is an upper bound on nesting depth."""

    def make_node(path: Column, content: Column) -> Column:
        return struct(path.alias("path"), content.alias("value"))

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        fields = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        element_path = concat_ws("", path, lit("[]"))
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                _extract_array(parent["value"]),
                lambda element: make_node(element_path, element),
            ),
            array(make_node(path, lit(None).cast("variant"))),
        )

    def build_state(nodes: Column, paths: Column) -> Column:
        leaves = F.filter(nodes, lambda node: node["value"].isNull())
        return struct(
            F.filter(nodes, lambda node: node["value"].isNotNull()).alias("open"),
            array_union(paths, leaves["path"]).alias("paths"),
        )

    def expand_level(state: Column, _: Column) -> Column:
        nodes = flatten(transform(state["open"], get_children))
        next_state = let(nodes, lambda children: build_state(children, state["paths"]))
        return when(F.size(state["open"]) > 0, next_state).otherwise(state)

    root = array(make_node(lit(None).cast("string"), value))
    steps = array_repeat(lit(0), coalesce(max_depth, lit(0)) + 1)
    final_state = aggregate(
        steps, build_state(root, array().cast("array<string>")), expand_level
    )
    return sort_array(array_compact(final_state["paths"]))


def _extract_array(value: Column, path: str = "") -> Column:
    return try_variant_get(value, f"$.{path}".rstrip("."), "array<variant>")


def _extract_values(value: Column, path: str) -> Column:
    """Return all values matching ``path`` as an array of variants."""
    array_path, is_array, remaining_path = path.removeprefix(".").partition("[]")
    if not is_array:
        return array(try_variant_get(value, f"$.{array_path}".rstrip("."), "variant"))
    matches = transform(
        _extract_array(value, array_path),
        lambda element: _extract_values(element, remaining_path),
    )
    return coalesce(flatten(matches), array())


def _extract_text(value: Column, paths: Sequence[str]) -> Column:
    values = concat(*(_extract_values(value, path) for path in paths))
    scalars = F.filter(values, lambda x: ~schema_of_variant(x).rlike("^(ARRAY|OBJECT)"))
    texts = transform(scalars, lambda x: x.cast("string"))
    return array_join(array_remove(texts, ""), "\n\n")


def _extract_turns(value: Column, layout: ChatLayout) -> Column:
    role_names = create_map(*map(lit, chain(*layout.role_names.items())))

    def apply_mapping(mapping: TurnMapping) -> Column:
        def build_turn(source: Column) -> Column:
            role = (
                _extract_text(source, [mapping.role_path])
                if mapping.role_path
                else lit(mapping.role)
            )
            if layout.role_names:
                role = let(
                    role, lambda raw_role: coalesce(role_names[raw_role], raw_role)
                )
            return struct(
                role.alias("role"),
                _extract_text(source, mapping.text_paths).alias("text"),
            )

        turns = transform(
            _extract_values(value, mapping.each) if mapping.each else array(value),
            build_turn,
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if mapping.optional
            else turns
        )

    return concat(*map(apply_mapping, layout.turns))
