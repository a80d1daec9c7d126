"""Format conversations as training windows within a token budget.

Windows are packed greedily at turn boundaries using prefix sums of the turns' token counts, within
sections of a few dozen windows. Nearly every conversation fits in one section, and its text is
shuffled once. Longer conversations use blockwise prefix sums and are split into sections, so that
no task collects an entire one. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.documents import text_or_empty
from starmart.llm.spans import let, span_of
from starmart.operators.joins import skew_safe_join
from starmart.operators.ordered import OrderedGroups
from starmart.storage.scratch import materialize

BOS_TOKEN = "<s>"

# The prefix and suffix around each role's text. Other roles are named using FALLBACK_DELIMITERS.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
FALLBACK_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
DELIMITER_TOKEN_COUNT = 4

_CONTROL_TOKEN_LOOKAHEAD = r"(?=/?(?:s>|SYS>>|INST]|ROLE]|TURN]))"
_TURN_ORDER = ["unnumbered", "turn", "role", "text", "tokens"]


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the history it may repeat as context."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    windows_per_section: int = 64

    @property
    def section_tokens(self) -> int:
        """The token budget of a section, the part of a conversation one task formats at a time."""
        return self.max_tokens * self.windows_per_section


def escape(text: Column) -> Column:
    """Escape every control token by inserting a backslash, even if it is already escaped."""
    return F.regexp_replace(text, rf"([<\[]\\*+){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL_TOKEN_LOOKAHEAD}", "$1$2")


def estimate_token_count(text: Column) -> Column:
    """Count a token for up to four letters, up to three digits, or any other visible character."""
    return F.regexp_count(text, F.lit(r"[a-zA-Z]{1,4}|[0-9]{1,3}|\S"))


def format_conversations(
    df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Every turn is new in exactly one window. Before its new turns, a window repeats the
    conversation's leading system turn and as much recent history as the budget allows. Output
    columns:

    - ``conv_id``, and ``first_turn``, the index of the first new turn, which orders the windows;
    - ``text``, ``n_tokens``, and ``n_repeated``, the number of context-only turns;
    - ``loss_spans``: the code point ranges to train on, covering the text of new assistant turns;
    - ``over_budget``: true if a single turn plus the system turn exceeds the budget. Such a turn
      gets its own window and is not truncated.

    ``token_count`` is the number of tokens in a row's text and defaults to an estimate. Null texts
    and roles are treated as empty, and null ids form one conversation. Unnumbered turns sort last,
    ties are broken by role and text, and duplicate rows are kept. Extra columns are ignored.
    """
    return format_sections(df, budget, token_count).select(
        "conv_id", F.inline("windows")
    )


def format_sections(
    df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the windows of ``format_conversations`` grouped into one row per section.

    The columns are ``conv_id``, ``section`` (the sort key within a conversation), ``is_whole``
    (true if the conversation fits one section's token budget) and the ordered ``windows``.
    """
    token_count = (
        estimate_token_count(text_or_empty()) if token_count is None else token_count
    )
    turns = df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        (F.greatest(token_count, F.lit(0)).cast("long") + DELIMITER_TOKEN_COUNT).alias(
            "tokens"
        ),
        F.lit(1).alias("turns"),
    )
    sizes = turns.groupBy("conv_id").agg(F.sum("tokens").alias("tokens"))
    long_ids = materialize(
        sizes.where(F.col("tokens") > budget.section_tokens).select("conv_id")
    )
    sections = _collect_short_conversations(
        skew_safe_join(turns, long_ids, "conv_id", "anti", match_nulls=True)
    )
    if not long_ids.isEmpty():
        long_turns = skew_safe_join(
            turns, long_ids, "conv_id", "semi", match_nulls=True
        )
        sections = sections.unionByName(_split_long_conversations(long_turns, budget))
    windows = _build_windows(F.col("turns"), F.col("system"), budget)
    return sections.select("conv_id", "section", "is_whole", windows.alias("windows"))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's new ``turns`` (role and text) and the ``targets`` in its loss spans."""
    window = F.struct("text", "n_repeated", "loss_spans")
    return windows.withColumns(
        {"turns": extract_new_turns(window), "targets": targets(window)}
    )


def extract_new_turns(window: Column) -> Column:
    """Parse the role and text of each new turn from a window's text."""
    patterns = [
        _delimited_pattern(*delimiters)
        for delimiters in (*ROLE_DELIMITERS.values(), FALLBACK_DELIMITERS)
    ]
    matches = F.regexp_extract_all(
        window["text"], F.lit("(?s)" + "|".join(patterns)), 0
    )
    return F.transform(
        F.filter(matches, lambda _, i: i >= window["n_repeated"]), _parse_turn
    )


def targets(window: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""

    def extract_span_text(span: Column) -> Column:
        return unescape(
            F.substring(window["text"], span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform(window["loss_spans"], extract_span_text)


def _render_turn(role: Column, text: Column) -> Column:
    prefix, separator, suffix = map(F.lit, FALLBACK_DELIMITERS)
    rendered = F.concat(prefix, escape(role), separator, escape(text), suffix)
    for name, (prefix, suffix) in ROLE_DELIMITERS.items():
        delimited = F.concat(F.lit(prefix), escape(text), F.lit(suffix))
        rendered = F.when(role == name, delimited).otherwise(rendered)
    return rendered


def _parse_turn(rendered: Column) -> Column:
    def extract_group(delimiters: tuple[str, ...], index: int) -> Column:
        return unescape(
            F.regexp_extract(rendered, "(?s)" + _delimited_pattern(*delimiters), index)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    def add_role_case(fallback: Column, role: str) -> Column:
        delimiters = ROLE_DELIMITERS[role]
        parsed = build_turn(F.lit(role), extract_group(delimiters, 1))
        return F.when(rendered.startswith(delimiters[0]), parsed).otherwise(fallback)

    return reduce(
        add_role_case,
        ROLE_DELIMITERS,
        build_turn(
            extract_group(FALLBACK_DELIMITERS, 1), extract_group(FALLBACK_DELIMITERS, 2)
        ),
    )


def _delimited_pattern(*delimiters: str) -> str:
    return "(.*?)".join(rf"\Q{delimiter}\E" for delimiter in delimiters)


def _collect_short_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate single-section conversations. The prefix sums and grouping share one shuffle."""
    window_spec = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_totals = turns.withColumns(
        {
            f"{name}_before": F.sum(name).over(running_frame) - F.col(name)
            for name in ("turns", "tokens")
        }
    )
    first_turn = F.when(F.col("turns_before") == 0, F.struct(*_TURN_ORDER))
    sections = with_totals.groupBy("conv_id").agg(
        _collect_turns(own=F.lit(True)),
        F.max(_as_system_turn(first_turn)).alias("system"),
    )
    return sections.withColumns(
        {"section": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    )


def _split_long_conversations(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group turns into sections by starting token offset, preceded by candidate history turns."""
    ordered = OrderedGroups.of(turns, ["conv_id"], _TURN_ORDER)
    with_totals = ordered.with_running_totals("turns", "tokens").rows
    own_section = F.expr(f"tokens_before DIV {budget.section_tokens}")
    last_section = F.expr(
        f"(tokens_before + {budget.history_tokens}) DIV {budget.section_tokens}"
    )
    exploded = with_totals.withColumn(
        "section", F.explode(F.sequence(own_section, last_section))
    )
    sections = exploded.groupBy("conv_id", "section").agg(
        _collect_turns(F.col("section") == own_section)
    )

    first_turns = ordered.rows.groupBy("conv_id").agg(
        F.min(F.struct(*_TURN_ORDER)).alias("opening")
    )
    system_turns = first_turns.select(
        "conv_id", _as_system_turn(F.col("opening")).alias("system")
    )
    sections = skew_safe_join(sections, system_turns, "conv_id", match_nulls=True)
    return sections.withColumn("is_whole", F.lit(False))


def _collect_turns(own: Column) -> Column:
    """Collect a section's rendered turns in order. ``own`` is false for history-only turns."""
    turn = F.struct(
        F.col("turns_before").alias("place"),
        F.col("tokens_before").alias("start"),
        (F.col("tokens_before") + F.col("tokens")).alias("end"),
        own.alias("own"),
        (F.col("role") == "assistant").alias("target"),
        _render_turn(F.col("role"), F.col("text")).alias("rendered"),
    )
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _as_system_turn(first_turn: Column) -> Column:
    """Return the first turn's token count and rendered text, or null if it is not a system turn."""
    rendered = _render_turn(first_turn["role"], first_turn["text"])
    system_turn = F.struct(
        first_turn["tokens"].alias("tokens"), rendered.alias("rendered")
    )
    return F.when(first_turn["role"] == "system", system_turn)


def _build_windows(turns: Column, system_turn: Column, budget: WindowBudget) -> Column:
    """Build a section's windows. ``head`` indexes the first turn, ``new`` the first new turn."""

    def get_repeated_system_turn(head: Column) -> Column:
        return F.when(turns[head]["place"] > 0, system_turn)

    def count_tokens(head: Column, last: Column) -> Column:
        system_tokens = F.ifnull(get_repeated_system_turn(head)["tokens"], F.lit(0))
        return system_tokens + turns[last]["end"] - turns[head]["start"]

    def start_window(first_new: Column) -> Column:
        def fits_budget(head: Column) -> Column:
            history_fits = (
                turns[first_new]["start"] - turns[head]["start"]
                <= budget.history_tokens
            )
            return history_fits & (count_tokens(head, first_new) <= budget.max_tokens)

        candidates = F.sequence(
            F.greatest(first_new - budget.history_turns, F.lit(0)), first_new
        )
        head = F.ifnull(F.array_min(F.filter(candidates, fits_budget)), first_new)
        return F.struct(head.alias("head"), first_new.alias("new"))

    def add_turn(starts: Column, index: Column) -> Column:
        fits = (
            count_tokens(F.try_element_at(starts, F.lit(-1))["head"], index)
            <= budget.max_tokens
        )
        return F.when(fits, starts).otherwise(
            F.array_append(starts, start_window(index))
        )

    def render_window(start: Column, end: Column) -> Column:
        head, first_new = start["head"], start["new"]
        window_turns = F.slice(turns, head + 1, end - head)
        prefix = F.concat_ws(
            "", F.lit(BOS_TOKEN), get_repeated_system_turn(head)["rendered"]
        )
        return F.struct(
            turns[first_new]["place"].alias("first_turn"),
            F.concat_ws("", prefix, window_turns["rendered"]).alias("text"),
            count_tokens(head, end - 1).alias("n_tokens"),
            (
                first_new
                - head
                + get_repeated_system_turn(head).isNotNull().cast("int")
            ).alias("n_repeated"),
            _loss_spans(
                window_turns, F.length(prefix), turns[first_new]["place"]
            ).alias("loss_spans"),
            (count_tokens(head, end - 1) > budget.max_tokens).alias("over_budget"),
        )

    def render_windows(starts: Column) -> Column:
        def get_window_end(index: Column) -> Column:
            return F.ifnull(F.get(starts, index + 1)["new"], F.size(turns))

        return F.transform(
            starts, lambda start, index: render_window(start, get_window_end(index))
        )

    own_indices = F.array_compact(
        F.transform(turns, lambda turn, index: F.when(turn["own"], index))
    )
    return F.aggregate(
        own_indices,
        F.array().cast("array<struct<head: int, new: int>>"),
        add_turn,
        render_windows,
    )


def _loss_spans(
    window_turns: Column, start_offset: Column, first_new: Column
) -> Column:
    prefix_len, suffix_len = map(len, ROLE_DELIMITERS["assistant"])

    def add_turn(acc: Column, turn: Column) -> Column:
        def advance_to(end: Column) -> Column:
            appended = F.array_append(
                acc["spans"], span_of(acc["at"] + prefix_len, end - suffix_len)
            )
            is_new_target = turn["target"] & (turn["place"] >= first_new)
            spans = F.when(is_new_target, appended).otherwise(acc["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        return let(acc["at"] + F.length(turn["rendered"]), advance_to)

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(start_offset.alias("at"), empty_spans.alias("spans"))
    return F.aggregate(window_turns, initial, add_turn)["spans"]
