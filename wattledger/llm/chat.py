"""Format conversations into token-budgeted training windows using only Spark built-in functions.

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. Inside a role or text,
these three markers are escaped with a backslash after the ``<``. Markers that already have
backslashes there get one more, which makes escaping reversible and leaves all other text unchanged.

Window boundaries come from prefix sums of token counts over the whole conversation. Turns are
shuffled by chunk. A conversation is a single chunk unless it is very long, in which case it is
split at window boundaries. Each chunk then receives the preceding token total and context, so
chunking does not affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.tasks import salted_lookup
from wattledger.operators.numbering import with_exclusive_prefix_sum
from wattledger.sources.scratch import materialize, stage

_OPEN = "<turn>"
_MIDDLE = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_MIN_BUDGETS_PER_CHUNK = 4
_TEXT_COLUMNS = ("turns", "loss")
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_windows")


@dataclass(frozen=True)
class TokenBudget:
    """The token limit per window, and limits on the history repeated from earlier turns."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "The history must not be negative, and must leave room for new turns"
            )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def token_upper_bound(text: Column) -> Column:
    """Return the escaped text's byte length, an upper bound on its byte-level token count."""
    return F.octet_length(F.when(text.contains("<"), escape(text)).otherwise(text))


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, _MIDDLE, 1), F.lit(len(_OPEN) + 1))
        content = F.substring_index(turn, _MIDDLE, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def _turn_struct(position: Column, end: Column) -> Column:
    return F.struct(
        position.alias("position"), end.alias("end"), "role", "text", "tokens"
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list(_turn_struct(F.col("position"), F.col("end"))))


def _stride(budget: TokenBudget) -> Column:
    """Return a window's token budget for new turns, after reserving the system turn and history."""
    return F.greatest(
        budget.tokens - F.col("system_tokens") - budget.history_tokens, F.lit(1)
    )


def _stride_start(end: Column, budget: TokenBudget) -> Column:
    """Return the start offset of the stride containing a turn's last token."""
    last_token = F.greatest(end - 1, F.lit(0))
    return last_token - last_token % _stride(budget)


def _summarize_chunks(turns: DataFrame) -> DataFrame:
    """Return each chunk's turn range ``[first, past)``, token offset, successor and system turn."""
    zero = F.lit(0).cast("long")
    system_turn = F.when(F.col("role") == "system", _turn_struct(zero, zero)).alias(
        "system"
    )
    leading_system_turn = F.min(
        F.struct(F.isnull("turn"), "turn", "role", system_turn)
    )["system"]
    running_window = Window.partitionBy("chunk.conv_id").orderBy("chunk.number")
    stop = F.sum("n").over(running_window)
    system_turn = F.first("opening").over(running_window)
    return (
        turns.groupBy("chunk")
        .agg(
            F.count("*").alias("n"),
            F.sum("tokens").alias("size"),
            leading_system_turn.alias("opening"),
        )
        .select(
            "chunk",
            "size",
            (stop - F.col("n")).alias("first"),
            stop.alias("past"),
            (F.sum("size").over(running_window) - F.col("size")).alias("tokens_before"),
            F.lead("chunk").over(running_window).alias("next_chunk"),
            system_turn.alias("system"),
            F.coalesce(system_turn["tokens"], zero).alias("system_tokens"),
        )
    )


def _split_at_stride_boundaries(
    turns: DataFrame, budget: TokenBudget, chunk_tokens: int
) -> DataFrame:
    """Assign ``end`` and ``chunk`` to turns of long conversations with a distributed prefix sum."""
    sort_cols = ["chunk", "has_no_number", "turn", "role", "text", "tokens", "origin"]
    helper_cols = {"has_no_number": F.isnull("turn"), "origin": F.spark_partition_id()}
    sortable = stage(turns.withColumns(helper_cols))
    summed = stage(
        with_exclusive_prefix_sum(sortable, "before", F.col("tokens"), sort_cols)
    )
    offsets = materialize(summed.groupBy("chunk").agg(F.min("before").alias("start")))
    end = F.col("before") - F.col("start") + F.col("tokens") - F.col("system_tokens")
    chunk = F.col("chunk").withField(
        "number", F.floor(_stride_start(end, budget) / chunk_tokens)
    )
    return salted_lookup(summed, offsets, "chunk").withColumns(
        {"end": end, "chunk": chunk}
    )


def _get_carryover_turns(
    turns: DataFrame, chunks: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Return the previous chunk's trailing turns for each chunk that continues a conversation."""
    last_end = F.expr("tokens_before + size - system_tokens").alias("last_end")
    chunk_ends = chunks.filter("next_chunk IS NOT NULL").select(
        "chunk", "next_chunk", "past", last_end
    )
    rank_from_end = F.row_number().over(
        Window.partitionBy("next_chunk").orderBy(F.desc("end"))
    )
    return (
        turns.join(chunk_ends, "chunk")
        .filter(F.col("last_end") - F.col("end") < budget.history_tokens)
        .withColumn("position", F.col("past") - rank_from_end)
        .groupBy(F.col("next_chunk").alias("chunk"))
        .agg(_collect_sorted_turns().alias("handover"))
    )


def _assign_chunks(
    turns: DataFrame, budget: TokenBudget, chunk_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return the turns with their final ``chunk``, and chunk summaries with ``handover`` turns."""
    summaries = materialize(_summarize_chunks(turns))
    is_long = F.col("size") > chunk_tokens
    short_chunks = summaries.filter(~is_long).withColumn(
        "handover", F.slice(F.array("system"), 1, 0)
    )
    long_chunks = summaries.filter(is_long).select("chunk", "system_tokens")
    if not long_chunks.count():
        return turns, short_chunks
    flagged = salted_lookup(turns, long_chunks, "chunk", "left")
    is_short = F.isnull("system_tokens")
    split_turns = _split_at_stride_boundaries(
        flagged.filter(~is_short), budget, chunk_tokens
    )
    chunks = materialize(_summarize_chunks(split_turns))
    chunks = materialize(
        chunks.join(_get_carryover_turns(split_turns, chunks, budget), "chunk", "left")
    )
    unsplit_turns = flagged.filter(is_short).select(*turns.columns)
    return unsplit_turns.union(split_turns.select(*turns.columns)), short_chunks.union(
        chunks
    )


def _with_prefix_sums(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and ``end`` token offset within its conversation.

    ``end`` excludes the system turn, for which every window reserves ``system_tokens``.
    """
    running_window = (
        Window.partitionBy("chunk")
        .orderBy(F.asc_nulls_last("turn"), "role", "text", "tokens")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return turns.join(chunks, "chunk").withColumns(
        {
            "position": F.col("first") + F.count("*").over(running_window) - 1,
            "end": F.col("tokens_before")
            + F.sum("tokens").over(running_window)
            - F.col("system_tokens"),
        }
    )


def _group_into_spans(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Group consecutive turns into sorted arrays that each fit in a window with the system turn.

    A conversation's tokens are split into strides, and each turn is assigned to the stride it ends
    in. A turn that starts in an earlier stride gets its own span if it would exceed the budget.
    """
    available_tokens = budget.tokens - F.col("system_tokens")
    stride_window = Window.partitionBy("chunk", "stride")
    is_first = F.col("position") == F.min("position").over(stride_window)
    return (
        turns.withColumn("stride", _stride_start(F.col("end"), budget))
        .withColumn(
            "alone", is_first & (F.sum("tokens").over(stride_window) > available_tokens)
        )
        .groupBy("chunk", "stride", "alone")
        .agg(_collect_sorted_turns().alias("turns"), F.sum("tokens").alias("tokens"))
        .withColumn("first_turn", F.col("turns")[0]["position"])
    )


def _with_context(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add a ``context`` column with the system turn and as many directly preceding turns as fit."""
    last_turn = F.try_element_at("before", F.lit(-1))
    available_tokens = budget.tokens - F.col("system_tokens") - F.col("tokens")

    def is_in_history(turn: Column) -> Column:
        suffix_tokens = last_turn["end"] - turn["end"] + turn["tokens"]
        fits = suffix_tokens <= F.least(available_tokens, F.lit(budget.history_tokens))
        is_system = F.isnotnull("system") & (turn["position"] == 0)
        return (
            fits
            & (turn["position"] >= F.col("first_turn") - budget.history_turns)
            & ~is_system
        )

    chunk_window = Window.partitionBy("chunk").orderBy("first_turn")
    no_turns = F.slice("turns", 1, 0)
    previous = (
        F.lag("turns", lag).over(chunk_window)
        for lag in range(budget.history_turns, 0, -1)
    )
    candidates = F.concat(
        *(F.coalesce(turns, no_turns) for turns in (F.col("handover"), *previous))
    )
    system_context = F.array_compact(
        F.array(F.when(F.col("first_turn") > 0, F.col("system")))
    )
    spans = spans.withColumn("before", candidates)
    return spans.withColumn(
        "context", F.concat(system_context, F.filter("before", is_in_history))
    )


def _render_windows(windows: DataFrame, target_role: str) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = F.concat(F.lit(_OPEN), escape(turn["role"]), F.lit(_MIDDLE))
        is_target = (turn["role"] == target_role) & (
            turn["position"] >= F.col("first_turn")
        )
        body = escape(turn["text"])
        return F.struct(
            header.alias("head"), body.alias("body"), is_target.alias("is_target")
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        length = F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn["is_target"], F.array_append(acc["spans"], span))
        chars = start + length + len(_CLOSE)
        return F.struct(
            chars.alias("chars"), spans.otherwise(acc["spans"]).alias("spans")
        )

    no_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("chars"), no_spans.alias("spans"))
    texts = F.transform(
        "written", lambda turn: F.concat(turn["head"], turn["body"], F.lit(_CLOSE))
    )
    n_tokens = F.aggregate(
        "context", "tokens", lambda total, turn: total + turn["tokens"]
    )
    is_chunk_end = F.col("first_turn") + F.size("turns") == F.col("past")
    return windows.withColumn(
        "written", F.transform(F.concat("context", "turns"), render_turn)
    ).select(
        "chunk.conv_id",
        "first_turn",
        F.size("context").alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        F.array_join(texts, "").alias("text"),
        F.aggregate("written", initial_state, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
        (F.isnull("next_chunk") & is_chunk_end).alias("is_last"),
        "chunk",
    )


def format_chats(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    *,
    tokens: Column | None = None,
    marker_tokens: int | None = None,
    target_role: str = "assistant",
    chunk_tokens: int = 1 << 17,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into training windows of complete turns.

    Each window has ``conv_id``, ``text`` and ``n_tokens``. It starts with ``n_repeated`` context
    turns: the system turn, if the conversation starts with one, and the most recent preceding
    turns. ``first_turn`` is the 0-based position of its first new turn in the conversation.
    ``loss_spans`` holds the 0-based ``start`` and the ``length``, in code points, of the text of
    each new ``target_role`` turn, so every target is trained on once. ``is_last`` flags the final
    window of a conversation. The output is partitioned by ``chunk``.

    A turn costs ``tokens`` for its text plus ``marker_tokens`` for its role and markers. Both
    default to :func:`token_upper_bound`, which is safe for any byte-level tokenizer but underfills
    windows; pass actual counts to fill them. ``chunk_tokens`` limits how much of a conversation one
    task processes. The windows depend on neither it nor the specific values used to number turns.

    Turns are never split. A turn that exceeds the budget together with the system turn gets its own
    window, with ``n_tokens`` above the budget. Null roles and texts are treated as empty. Null turn
    numbers sort last, and ties are broken by role, then text; duplicate rows are kept. Rows with a
    null ``conv_id`` form one conversation. Empty input yields no windows. Other columns are
    ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    if marker_tokens is None:
        overhead_tokens = token_upper_bound(role) + len(_OPEN + _MIDDLE + _CLOSE)
    else:
        overhead_tokens = F.lit(max(marker_tokens, 1))
    text_tokens = (
        token_upper_bound(text) if tokens is None else F.greatest(tokens, F.lit(0))
    )
    turns = conversations.select(
        F.struct("conv_id", F.lit(0).cast("long").alias("number")).alias("chunk"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (text_tokens.cast("long") + overhead_tokens).alias("tokens"),
    )
    # Enforce a minimum chunk size so a window's history never extends past the previous chunk.
    chunk_tokens = max(chunk_tokens, _MIN_BUDGETS_PER_CHUNK * budget.tokens)
    turns, chunks = _assign_chunks(turns, budget, chunk_tokens)
    spans = _group_into_spans(_with_prefix_sums(turns, chunks), budget).join(
        chunks, "chunk"
    )
    return _render_windows(_with_context(spans, budget), target_role)


def _parse_windows(windows: DataFrame) -> DataFrame:
    """Derive ``_TEXT_COLUMNS`` and ``_COUNT_COLUMNS`` from only each window's text and mask."""
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns, lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {"lines": lines, "loss": F.array_join(targets, "")}
    ).withColumns(
        {
            "turns": F.array_join("lines", ""),
            "n_turns": F.size("lines"),
            "loss_chars": F.length("loss"),
            "formatted_chars": F.length(text),
            "n_windows": F.lit(1),
        }
    )


def _joined(parts: DataFrame, *keys: str) -> DataFrame:
    """Group parts by ``keys``, concatenating their texts in turn order and summing their counts."""

    def concat_in_order(name: str) -> Column:
        texts = F.sort_array(F.collect_list(F.struct("first_turn", name)))[name]
        return F.array_join(texts, "").alias(name)

    return parts.groupBy(*keys).agg(
        F.min("first_turn").alias("first_turn"),
        F.bool_or("is_last").alias("is_last"),
        *map(concat_in_order, _TEXT_COLUMNS),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )


def _with_digests(parts: DataFrame, should_hash: Column) -> DataFrame:
    digests = {
        name: F.when(should_hash, F.sha2(name, 256)).otherwise(F.col(name))
        for name in _TEXT_COLUMNS
    }
    return parts.withColumns(digests)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its windows' text and loss mask, and return its digests.

    ``turns_sha256`` covers the role and text of all ``n_turns``, each followed by a newline.
    ``loss_sha256`` covers the ``loss_chars`` code points in the loss mask, unescaped and in order.
    ``formatted_chars`` and ``n_windows`` measure the output size.

    Unlike formatting, hashing needs the whole conversation in a single value. Single-chunk
    conversations are hashed in the partition where they were formatted, so only the text of longer
    ones is shuffled again.
    """
    is_complete = F.col("is_whole")
    chunks = _joined(_parse_windows(windows), "conv_id", "chunk")
    chunks = chunks.withColumn(
        "is_whole", (F.col("first_turn") == 0) & F.col("is_last")
    )
    conversations = _joined(_with_digests(chunks, is_complete), "conv_id", "is_whole")
    return _with_digests(conversations, ~is_complete).select(
        "conv_id",
        "n_turns",
        F.col("turns").alias("turns_sha256"),
        "loss_chars",
        F.col("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
