"""Test that chat windows respect the token budget and cover each turn and loss target exactly once.

All conversations in these tests are synthetic.
"""

import hashlib
import random
import re
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, read_sample_rows
from tests.support import create_df, get_physical_plan, rows
from wattledger.llm.chat import (
    TokenBudget,
    audit_windows,
    escape,
    format_chats,
    parse_turns,
    unescape,
)
from wattledger.llm.inputs import BYTE_BPE_FILE, get_tokenizer_path

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MARKER_PARTS = [
    "<",
    "\\",
    "/",
    "turn>",
    "text>",
    "<turn>",
    "</turn>\n",
    "<text>",
    "\n",
    "$1",
    "😀",
]
BUDGET = TokenBudget(tokens=100, history_tokens=30, history_turns=2)


def random_marker_text(rng: random.Random) -> str:
    return "".join(rng.choices(MARKER_PARTS, k=rng.randrange(12)))


def edge_case_turns() -> list[tuple]:
    rng = random.Random(10)
    roles = ["user", "assistant"]
    return [
        (1, -1, "system", "Be brief."),
        *((1, turn, roles[turn % 2], random_marker_text(rng)) for turn in range(700)),
        *((2, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (3, 0, "system", "long " * 50),
            (3, 1, "user", "hi"),
            (3, 2, "assistant", "yes " * 9000),
        ),
        *(
            (4, None, "user", "last"),
            (4, 0, "user", "b"),
            (4, 0, "user", "a"),
            (4, 0, "user", "a"),
        ),
        *(
            (5, 0, None, "no role"),
            (5, 1, "a<text>\nb", "odd role"),
            (5, 2, "system", "late"),
        ),
        *((None, turn, roles[turn % 2], "no conversation " * 3) for turn in range(5)),
        (6, 0, "system", "alone"),
    ]


def group_by_conversation(turns: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in conversations.items()
    }


def expected_digests(turns: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, conv_turns in group_by_conversation(turns).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return sort_rows(expected)


def collect_audit_rows(windows) -> list[tuple]:
    return rows(audit_windows(windows).drop("formatted_chars", "n_windows"))


@pytest.fixture(scope="module")
def windows(spark):
    turns_df = create_df(spark, TURN_SCHEMA, edge_case_turns()).withColumns(
        {"tokens": F.lit("x"), "end": F.lit(1)}
    )
    token_options = {"tokens": F.length("text"), "marker_tokens": 4}
    return format_chats(
        turns_df.repartition(3), BUDGET, chunk_tokens=1, **token_options
    )


def test_edge_case_conversations_round_trip(windows):
    assert collect_audit_rows(windows) == expected_digests(edge_case_turns())


def test_windows_fit_budget_and_repeat_system_turn_and_limited_history(windows):
    def count_tokens(turns) -> int:
        return sum(len(text) + 4 for _, text in turns)

    conversations = group_by_conversation(edge_case_turns())
    n_with_assistant_history = 0
    for window in windows.withColumn("turns", parse_turns(F.col("text"))).collect():
        conv_turns, turns = conversations[window.conv_id], list(
            map(tuple, window.turns)
        )
        system_turns = conv_turns[:1] if conv_turns[0][0] == "system" else []
        history, new_turns = (
            turns[len(system_turns) : window.n_repeated],
            turns[window.n_repeated :],
        )
        assert turns[: len(system_turns)] == system_turns
        assert (
            history + new_turns
            == conv_turns[
                window.first_turn - len(history) : window.first_turn + len(new_turns)
            ]
        )
        assert (
            len(history) <= BUDGET.history_turns
            and count_tokens(history) <= BUDGET.history_tokens
        )
        assert window.n_tokens == count_tokens(turns)
        assert window.is_last == (window.first_turn + len(new_turns) == len(conv_turns))
        assert window.n_tokens <= BUDGET.tokens or (len(new_turns) == 1 and not history)
        assert len(window.loss_spans) == sum(
            role == "assistant" for role, _ in new_turns
        )
        n_with_assistant_history += any(role == "assistant" for role, _ in history)
    assert n_with_assistant_history > 20


def reference_windows(conv_turns: list[tuple], budget: TokenBudget) -> list[tuple]:
    """Return the expected ``(first_turn, n_repeated, n_tokens)`` per window of a conversation."""
    token_counts = [len(text) + 4 for _, text in conv_turns]
    system_tokens = token_counts[0] if conv_turns[0][0] == "system" else 0
    capacity = budget.tokens - system_tokens
    end_offsets = [end - system_tokens for end in accumulate(token_counts)]
    stride = max(capacity - budget.history_tokens, 1)
    spans = []
    windows = []
    for _, turns in groupby(
        range(len(conv_turns)), lambda turn: max(end_offsets[turn] - 1, 0) // stride
    ):
        first, *rest = turns
        fits_budget = sum(token_counts[first : first + 1 + len(rest)]) <= capacity
        spans += filter(None, [[first, *rest]] if fits_budget else [[first], rest])
    for span in spans:
        span_tokens = sum(token_counts[turn] for turn in span)
        history_counts = token_counts[
            max(span[0] - budget.history_turns, bool(system_tokens)) : span[0]
        ]
        while history_counts and sum(history_counts) > min(
            capacity - span_tokens, budget.history_tokens
        ):
            history_counts.pop(0)
        context_counts = [system_tokens] * bool(
            system_tokens and span[0]
        ) + history_counts
        windows.append(
            (span[0], len(context_counts), span_tokens + sum(context_counts))
        )
    return windows


def test_window_boundaries_depend_only_on_budget(spark, windows):
    conversations = group_by_conversation(edge_case_turns())
    expected = (
        (i, *window)
        for i, turns in conversations.items()
        for window in reference_windows(turns, BUDGET)
    )
    assert rows(
        windows, "conv_id", "first_turn", "n_repeated", "n_tokens"
    ) == sort_rows(expected)
    assert windows.where("conv_id = 1").select("chunk").distinct().count() > 20

    renumbered_df = create_df(spark, TURN_SCHEMA, edge_case_turns()).withColumn(
        "turn", 1000 * F.col("turn") + 253
    )
    unchunked_df = format_chats(
        renumbered_df, BUDGET, tokens=F.length("text"), marker_tokens=4
    )
    assert rows(unchunked_df.drop("chunk")) == rows(windows.drop("chunk"))


def test_only_single_turn_windows_exceed_budget_with_real_tokenizer(spark):
    turns = read_sample_rows(
        "sf0.01", "conversations", "conv_id", "turn", "role", "text"
    )
    turns += [(-1, turn, "user", "漢字かな😀" * turn) for turn in range(40)]
    turns += [(-2, turn, role, text) for _, turn, role, text in edge_case_turns()]
    encode = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE)).encode
    for window in format_chats(create_df(spark, TURN_SCHEMA, turns)).collect():
        assert len(encode(window.text)) <= window.n_tokens
        assert (
            window.n_tokens <= 1024
            or window.text.count("<turn>") == window.n_repeated + 1
        )


def test_long_conversation_windows_include_history(spark):
    turns = [(1, index, "user" if index else "system", "") for index in range(1000)]
    turns_df = create_df(spark, TURN_SCHEMA, turns)
    windows_df = format_chats(
        turns_df, TokenBudget(52, 8, 2), tokens=F.lit(0), marker_tokens=4
    )
    assert set(rows(windows_df.where("first_turn > 0"), "n_repeated")) == {(3,)}


def test_loss_spans_exclude_repeated_assistant_turns(spark):
    turns = [
        ("system", "S"),
        ("user", "Q1"),
        ("assistant", "A1"),
        ("assistant", "</turn>"),
    ]
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    windows_df = format_chats(
        turns_df, TokenBudget(20, 5, 1), tokens=F.lit(1), marker_tokens=4
    )
    window_rows = windows_df.orderBy("first_turn").collect()
    system = "<turn>system<text>S</turn>\n"
    answer = "<turn>assistant<text>A1</turn>\n"
    assert [window.text for window in window_rows] == [
        f"{system}<turn>user<text>Q1</turn>\n{answer}",
        f"{system}{answer}<turn>assistant<text><\\/turn></turn>\n",
    ]
    loss_texts = [
        [w.text[start : start + length] for start, length in w.loss_spans]
        for w in window_rows
    ]
    assert loss_texts == [["A1"], ["<\\/turn>"]]


def test_escape_handles_all_markers_and_round_trips(spark):
    rng = random.Random(11)
    df = create_df(
        spark, "text string", [(random_marker_text(rng),) for _ in range(3000)]
    )
    escaped_col = escape(F.col("text"))
    for text, escaped, unescaped in df.select(
        "text", escaped_col, unescape(escaped_col)
    ).collect():
        assert unescaped == text and not re.search("</?turn>|<text>", escaped)


def test_sample_data_round_trips_without_python_udfs(spark):
    turns = read_sample_rows(
        "sf0.01", "conversations", "conv_id", "turn", "role", "text"
    )
    windows_df = format_chats(create_df(spark, TURN_SCHEMA, turns))
    assert not re.search(
        "Python|Pandas|InArrow", get_physical_plan(audit_windows(windows_df))
    )
    assert collect_audit_rows(windows_df) == expected_digests(turns)


def test_audit_reuses_chunk_partitioning(unbroadcast):
    def count_shuffles(df) -> int:
        return get_physical_plan(df).count("hashpartitioning")

    windows_df = format_chats(
        create_df(unbroadcast, TURN_SCHEMA, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    )
    assert count_shuffles(audit_windows(windows_df)) == count_shuffles(windows_df) + 1


def test_empty_input_produces_no_windows(spark):
    assert collect_audit_rows(format_chats(create_df(spark, TURN_SCHEMA, []))) == []


def test_rejects_budget_with_no_tokens_for_new_turns():
    with pytest.raises(ValueError):
        TokenBudget(tokens=10, history_tokens=10)
