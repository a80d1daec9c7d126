import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from starmart.llm.chat import (
    DELIMITER_TOKEN_COUNT,
    WindowBudget,
    format_conversations,
    parse_windows,
)
from starmart.llm.queries import conversation_digests
from tests.llm.corpus import to_multiset, documents

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# All conversations in these tests are synthetic.
TEXT_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    " [/INST]",
    "\n<</SYS>>",
    "[/ROLE]",
    "[/TURN]",
    "<\\/s>",
]
TEXT_FRAGMENTS += [*"<[\\/ \n$🙂", "s>", "INST]", "hello there"]


def generate_rows():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool[/ROLE]", None]
    rows = [(conv_id, -1, "system", "Be brief.") for conv_id in (1, 3, 4, None)]
    for conv_id, num_turns in {1: 300, 2: 60, 3: 1, None: 7}.items():
        for turn in range(num_turns):
            text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))
            rows.append((conv_id, turn, rng.choice(roles), text))
    edge_cases = [
        (1, None, "assistant", None),
        (1, 7, "assistant", "long " * 40_000),
        (2, 3, "user", "tie"),
    ]
    return [*rows, *edge_cases, rows[9], rows[0]]


def brute_force(rows, budget):
    conversations = defaultdict(list)
    expected = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, unsorted_turns in conversations.items():
        turns = [turn[2:] for turn in sorted(unsorted_turns)]

        def get_window_turns(start, end, turns=turns):
            return turns[: start > 0 and turns[0][0] == "system"] + turns[start:end]

        def count_tokens(selected_turns):
            return sum(len(text) + DELIMITER_TOKEN_COUNT for _, text in selected_turns)

        first_turn = 0
        while first_turn < len(turns):
            start, end = first_turn, first_turn + 1
            while (
                start > max(first_turn - budget.history_turns, 0)
                and count_tokens(turns[start - 1 : first_turn]) <= budget.history_tokens
                and count_tokens(get_window_turns(start - 1, end)) <= budget.max_tokens
            ):
                start -= 1
            while (
                end < len(turns)
                and count_tokens(get_window_turns(start, end + 1)) <= budget.max_tokens
            ):
                end += 1
            targets = tuple(
                text for role, text in turns[first_turn:end] if role == "assistant"
            )
            sizes = count_tokens(get_window_turns(start, end)), len(
                get_window_turns(start, first_turn)
            )
            expected[
                conv_id, first_turn, *sizes, tuple(turns[first_turn:end]), targets
            ] += 1
            first_turn = end
    return expected


def test_windows_match_brute_force_and_round_trip(spread_spark):
    rows = generate_rows()
    budget = WindowBudget(100, 3, 40, windows_per_section=10_000)
    windows = format_conversations(
        documents(spread_spark, rows, TURNS_SCHEMA), budget, F.length("text")
    )
    columns = "conv_id", "first_turn", "n_tokens", "n_repeated", "turns", "targets"
    assert to_multiset(parse_windows(windows), *columns) == brute_force(rows, budget)


def test_splitting_long_conversation_into_sections_preserves_all_turns(spread_spark):
    rows = generate_rows()
    budget = WindowBudget(100, 3, 40, windows_per_section=2)
    windows = format_conversations(
        documents(spread_spark, rows, TURNS_SCHEMA), budget, F.length("text")
    )
    actual = parse_windows(windows).where("conv_id = 1").orderBy("first_turn").collect()
    expected = sorted(window for window in brute_force(rows, budget) if window[0] == 1)
    assert [turn for row in actual for turn in row.turns] == [
        t for row in expected for t in row[4]
    ]
    assert [text for row in actual for text in row.targets] == [
        t for row in expected for t in row[5]
    ]
    assert all(row.text.startswith("<s><<SYS>>\nBe brief.\n<</SYS>>") for row in actual)
    assert [len(row.turns) for row in actual if row.over_budget] == [1]
    assert sum(row.n_repeated > 1 for row in actual) > 0.8 * len(actual)


def test_short_conversation_formatting_is_unaffected_by_long_conversations(
    spread_spark,
):
    rows = generate_rows()
    budget = WindowBudget(100, 3, 40, windows_per_section=30)
    windows = format_conversations(
        documents(spread_spark, rows, TURNS_SCHEMA), budget, F.length("text")
    )
    actual = parse_windows(windows).where("NOT conv_id <=> 1")
    columns = "conv_id", "first_turn", "n_tokens", "n_repeated", "turns", "targets"
    assert to_multiset(actual, *columns) == brute_force(
        [row for row in rows if row[0] != 1], budget
    )


def test_digests_match_reference_for_split_and_unsplit_conversations(spread_spark):
    def compute_digest(texts):
        return sha256("".join(texts).encode()).hexdigest()

    rows, expected = [], Counter()
    for conv_id, num_turns in {1: 400, None: 300, 2: 5, 3: 1}.items():
        turns = [
            (("user", "assistant")[n % 2], f"{n} </s> " * 200) for n in range(num_turns)
        ]
        rows += [(conv_id, n, *turn) for n, turn in enumerate(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        lines = (f"{role}\n{text}\n" for role, text in turns)
        expected[
            conv_id,
            num_turns,
            compute_digest(lines),
            len(loss_text),
            compute_digest(loss_text),
        ] += 1
    actual = conversation_digests(documents(spread_spark, rows[::-1], TURNS_SCHEMA))
    assert (
        to_multiset(
            actual, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
        )
        == expected
    )


def test_short_conversations_are_shuffled_once(spark):
    rows = [
        (conv_id, turn, "user", "hello") for conv_id in range(3) for turn in range(3)
    ]
    digests = conversation_digests(documents(spark, rows, TURNS_SCHEMA))
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_chat_template_renders_expected_output_without_python_udfs(spark):
    rows = [(1, 0, "user", "Say </s>"), (1, 1, "assistant", "[INST] no")]
    windows = format_conversations(documents(spark, rows, TURNS_SCHEMA))
    assert to_multiset(windows, "text", "loss_spans") == {
        ("<s>[INST] Say <\\/s> [/INST] [\\INST] no</s>", ((28, 38),)): 1
    }
    assert "Python" not in windows._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert (
        parse_windows(
            format_conversations(documents(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
