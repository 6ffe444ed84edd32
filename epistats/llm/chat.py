"""Format conversations as training text with a loss mask, using only Spark SQL.

Input turns have the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. A
null role or text is treated as empty. Turns are sorted by ``turn`` (nulls last), then by role and
text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.llm.frames import bind, checkpoint
from epistats.operators.joins import lookup
from epistats.operators.ranking import with_position
from epistats.runtime import materialize_and_count

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class Role:
    """A role's opening and closing markers, and which of its segments contribute to the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template, with a finite-state machine (FSM) that validates role order.

    ``transitions`` maps each state to its allowed roles and their next states. The FSM starts in
    the first state and must end in an ``accepting`` state. A role missing from ``roles`` is
    rendered by name, between the first two fallback markers in ``stranger``.
    """

    beginning: str
    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    stranger: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        edges = [
            edge for outgoing in self.transitions.values() for edge in outgoing.items()
        ]
        if unknown := {state for _, state in edges}.union(self.accepting) - set(
            self.transitions
        ):
            raise ValueError(f"States without transitions: {sorted(unknown)}")
        if unknown := {role for role, _ in edges} - set(self.roles):
            raise ValueError(f"Roles without markers: {sorted(unknown)}")
        if len(self.escape) != 1 or any(
            len(m) < 2 or self.escape in m for m in self.markers
        ):
            raise ValueError(
                "The escape must be one character, and markers longer and without it"
            )
        for marker, other in product(self.markers, repeat=2):
            overlaps = any(other.startswith(marker[i:]) for i in range(1, len(marker)))
            if overlaps or (marker != other and marker in other):
                raise ValueError(
                    f"The markers {marker!r} and {other!r} could be confused"
                )

    @property
    def markers(self) -> list[str]:
        """The template's distinct control strings, sorted."""
        role_markers = chain.from_iterable(
            (role.opening, role.closing) for role in self.roles.values()
        )
        return sorted({self.beginning, *self.stranger, *role_markers})


INSTRUCT = Template(
    beginning="<s>",
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", learn_text=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def _build_literal_regex(strings: Iterable[str]) -> str:
    """Build a Java regex that matches any of the strings literally."""
    return "|".join("".join(rf"\x{{{ord(c):x}}}" for c in string) for string in strings)


def escape(text: Column, template: Template = INSTRUCT) -> Column:
    """Insert the escape character after each marker's first character; double existing escapes."""
    pattern = (
        rf"(?s)(?={_build_literal_regex([template.escape, *template.markers])})(.)"
    )
    return F.regexp_replace(text, pattern, f"$1\\{template.escape}")


def unescape(text: Column, template: Template = INSTRUCT) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(
        text, rf"(?s){_build_literal_regex([template.escape])}(.)", "$1"
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("turn").alias("unnumbered"), "turn").alias("place")
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", sort_key, *filled_cols)


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a zero-based ``part`` to normalized turns. Only multi-part conversations are sorted."""
    if turns_per_part < 1:
        raise ValueError(f"A part can't hold {turns_per_part} turns")
    counts = turns.groupBy("conv_id").count()
    long_convs, num_long = materialize_and_count(
        counts.filter(F.col("count") > turns_per_part)
    )
    single_part = turns.withColumn("part", F.lit(0).cast("long"))
    if not num_long:
        return single_part
    short_conv_turns = lookup(
        single_part, long_convs, ["conv_id"], "left_anti", match_nulls=True
    )
    long_conv_turns = lookup(
        turns, long_convs, ["conv_id"], "left_semi", match_nulls=True
    )
    with_row_id = checkpoint(
        long_conv_turns.withColumn("copy", F.monotonically_increasing_id())
    )
    ordered = with_position(with_row_id, with_row_id.columns)
    starts = checkpoint(
        ordered.groupBy("conv_id").agg(F.min("position").alias("start"))
    )
    with_start = lookup(ordered, starts, ["conv_id"], match_nulls=True)
    part = F.expr(f"(position - start) div {turns_per_part}")
    return short_conv_turns.union(with_start.select(*turns.columns, part))


def _gathered(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _fsm_state_struct(state: Column, accepted: Column) -> Column:
    return F.struct(state.alias("state"), accepted.cast("long").alias("accepted"))


def _run_fsm(roles: Column, start_state: Column, template: Template) -> Column:
    """Run the FSM over ``roles`` and return the final ``state`` and the ``accepted`` role count.

    States are encoded as indices. An out-of-order role leads to an absorbing error state, whose
    index is one past the template's last state.
    """
    states = list(template.transitions)
    known_roles = list(template.roles)
    error_state = len(states)
    transition_table = [
        states.index(outgoing[role]) if role in outgoing else error_state
        for outgoing in [*template.transitions.values(), {}]
        for role in [None, *known_roles]
    ]

    def apply_transition(acc: Column, role: Column) -> Column:
        role_idx = F.array_position(F.lit(known_roles), role).cast("int")
        state = F.lit(transition_table)[acc.state * (len(known_roles) + 1) + role_idx]
        return _fsm_state_struct(
            state, acc.accepted + (state != error_state).cast("int")
        )

    return F.aggregate(
        roles, _fsm_state_struct(start_state, F.lit(0)), apply_transition
    )


def _validation_columns(result: Column, template: Template) -> list[Column]:
    states = list(template.transitions)
    return [
        result.state.isin(sorted(map(states.index, template.accepting))).alias(
            "is_valid"
        ),
        F.when(result.state == len(states), result.accepted).alias("first_misplaced"),
    ]


def _validate_parts(turns: DataFrame, template: Template) -> DataFrame:
    """Run the FSM on each part independently from every state, then compose only the results."""

    def run_from_all_states(roles: Column) -> Column:
        states = F.sequence(F.lit(0), F.lit(len(template.transitions)))
        return F.transform(states, lambda state: _run_fsm(roles, state, template))

    def merge_part(acc: Column, part: Column) -> Column:
        outcome = part.outcomes[acc.state]
        return _fsm_state_struct(outcome.state, acc.accepted + outcome.accepted)

    result = F.aggregate(
        _gathered("part", "outcomes"), _fsm_state_struct(F.lit(0), F.lit(0)), merge_part
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(
            bind(_gathered("place", "role").role, run_from_all_states).alias("outcomes")
        )
        .groupBy("conv_id")
        .agg(result.alias("end"))
        .select("conv_id", *_validation_columns(F.col("end"), template))
    )


def check_order(
    turns: DataFrame,
    template: Template = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Validate each conversation's role order against the template's FSM.

    Returns ``conv_id``, ``is_valid`` and ``first_misplaced``, the zero-based index of the first
    out-of-order turn. The index is null if the conversation is in order but incomplete.

    The text column is not read, and at most ``turns_per_part`` turns are collected per group,
    regardless of how they are numbered. This limit does not affect the result.
    """
    return _validate_parts(
        _assign_parts(_normalize_turns(turns).drop("text"), turns_per_part), template
    )


def _segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def segments(role: Column, text: Column, template: Template = INSTRUCT) -> Column:
    """Render a turn as opening marker, escaped text and closing marker, each with a loss flag."""
    opening, separator, closing = template.stranger
    fallback_header = F.concat(F.lit(opening), escape(role, template), F.lit(separator))
    body = escape(text, template)
    rendered = F.array(_segment(fallback_header), _segment(body), _segment(closing))
    for name, spec in template.roles.items():
        role_segments = (
            _segment(spec.opening),
            _segment(body, spec.learn_text),
            _segment(spec.closing, spec.learn_closing),
        )
        rendered = F.when(role == name, F.array(*role_segments)).otherwise(rendered)
    return rendered


def _render_segments(
    turns: Column, is_first_part: Column, template: Template
) -> Column:
    turn_segments = F.transform(
        turns, lambda turn: segments(turn.role, turn.text, template)
    )
    prefix = F.array_repeat(_segment(template.beginning), is_first_part.cast("int"))
    return F.concat(prefix, F.flatten(turn_segments)).alias("segments")


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Render each conversation's ``segments`` and ``text``, validated as in :func:`check_order`.

    Invalid conversations are rendered too, so the caller can keep or drop them. A single shuffle
    collects each conversation into one row; if any may be too long, use :func:`format_in_parts`.
    """
    rendered = _render_segments(F.col("turns"), F.lit(True), template)
    return (
        _normalize_turns(turns)
        .groupBy("conv_id")
        .agg(_gathered("place", "role", "text").alias("turns"))
        .withColumn("end", _run_fsm(F.col("turns.role"), F.lit(0), template))
        .select("conv_id", *_validation_columns(F.col("end"), template), rendered)
        .withColumn("text", F.array_join("segments.text", ""))
    )


def format_in_parts(
    turns: DataFrame,
    template: Template = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations of any length, with one row per ``turns_per_part`` turns.

    Concatenating the rows by zero-based ``part`` reproduces :func:`format_conversations`. Each row
    carries the validation result of the whole conversation. Text is only collected per part, so no
    task has to collect an entire conversation's text.
    """
    with_part = _assign_parts(_normalize_turns(turns), turns_per_part)
    parts = with_part.groupBy("conv_id", "part").agg(
        _gathered("place", "role", "text").alias("turns")
    )
    return (
        lookup(
            parts, _validate_parts(with_part, template), ["conv_id"], match_nulls=True
        )
        .withColumn(
            "segments", _render_segments(F.col("turns"), F.col("part") == 0, template)
        )
        .withColumn("text", F.array_join("segments.text", ""))
        .drop("turns")
    )


def extract_loss_text(segments_col: Column, template: Template = INSTRUCT) -> Column:
    """Concatenate the unescaped text of the segments that contribute to the loss."""
    loss_segments = F.filter(segments_col, lambda segment: segment.loss)
    return F.array_join(
        F.transform(loss_segments, lambda segment: unescape(segment.text, template)), ""
    )


def parse_turns(text: Column, template: Template = INSTRUCT) -> Column:
    """Parse formatted text back into turns, each a struct of ``role`` and ``text``."""
    opening, separator, closing = template.stranger
    role_by_opening = {spec.opening: name for name, spec in template.roles.items()}
    opening_regex = f"{_build_literal_regex(role_by_opening)}|{_build_literal_regex([opening])}.*?{_build_literal_regex([separator])}"
    closing_regex = _build_literal_regex(
        [closing, *(spec.closing for spec in template.roles.values())]
    )
    pattern = F.lit(f"(?s)({opening_regex})(.*?)(?:{closing_regex})")
    role_map = F.create_map(*map(F.lit, chain.from_iterable(role_by_opening.items())))

    def parse_turn(header: Column, body: Column) -> Column:
        name = F.substring(
            header, len(opening) + 1, F.length(header) - len(opening + separator)
        )
        role = F.coalesce(F.try_element_at(role_map, header), unescape(name, template))
        return F.struct(role.alias("role"), unescape(body, template).alias("text"))

    return F.zip_with(
        *(F.regexp_extract_all(text, pattern, group) for group in (1, 2)), parse_turn
    )
