"""Split conversations into training windows that fit a token budget, using only Spark SQL.

Prefix sums of the turns' token counts give each turn an offset, and the offset range is divided into cells. Turns
that end in the same cell are the new turns of one window. The window prepends the system turn and as many whole
turns of history as fit. The loss mask covers only new assistant turns, so each is trained on exactly once.

The texts are shuffled once, by conversation. A conversation too large for one task uses a bucketed prefix sum instead
and is partitioned into sections of whole cells, each with copies of the turns that its windows may need as context.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.operators.running import with_running
from rentroll.sources.scratch import materialize, materialize_result

# A turn is rendered as TURN_START, its role, a newline, its text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SECTION_BYTES = 4 << 20
_TEMPLATE_TOKENS = 5
_BYTES_PER_TOKEN, _BYTES_PER_TURN = 4, 128
_TURNS_PER_BUCKET = 1024
_SORT_PREFIX_CHARS = 4
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count: one per run of up to four letters or digits, and one per other non-space character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one row per training window.

    The output columns are ``conv_id``, ``first_turn`` (0-based position of the first new turn), ``n_repeated`` (number
    of context turns before it), ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans`` (0-based code point offsets,
    ``stop`` exclusive). At most ``history`` tokens of history are repeated. The system turn is the first turn, if it
    has that role. Turns are never truncated or dropped: an oversized turn gets its own window, flagged ``over_budget``.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, duplicate
    rows count as separate turns, and rows with a null ``conv_id`` form one conversation. ``count_tokens`` receives the
    escaped text, and may return a column of exact counts instead. Other columns are ignored, and empty input produces
    no windows.

    Conversations larger than ``section_bytes`` are split across tasks, which changes the query plan but not the result.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be smaller than the budget")
    grid = _WindowGrid(budget, history)
    turns_df = _count_turn_tokens(turns, count_tokens)
    large_ids_df = find_large_conversations(turns, section_bytes)
    if large_ids_df.isEmpty():
        return _build_windows(_add_turn_offsets(turns_df), grid)
    join_condition = F.col("conv_id").eqNullSafe(F.col("large_id"))
    small_df = _add_turn_offsets(
        turns_df.join(large_ids_df, join_condition, "left_anti")
    )
    cells_per_section = max(section_bytes // (_BYTES_PER_TOKEN * budget), 1)
    large_df = _add_turn_offsets_by_section(
        turns_df.join(large_ids_df, join_condition, "left_semi"),
        grid,
        cells_per_section,
    )
    return _build_windows(small_df, grid).union(_build_windows(large_df, grid))


def find_large_conversations(
    turns: DataFrame, section_bytes: int = SECTION_BYTES
) -> DataFrame:
    """Return a materialized DataFrame with the ``large_id`` of each conversation larger than ``section_bytes``."""
    turns_df = _count_turn_tokens(turns, estimate_tokens)
    size = F.sum(
        F.octet_length("turn.role") + F.octet_length("turn.text") + _BYTES_PER_TURN
    ).alias("size")
    return materialize(
        turns_df.groupBy(F.col("conv_id").alias("large_id"))
        .agg(size)
        .filter(F.col("size") > section_bytes)
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        content = F.substr(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - 1 - len(TURN_END),
        )
        return F.struct(
            F.url_decode(role).alias("role"), unescape(content).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Return the original, unescaped texts covered by a window's loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["stop"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    """Insert an extra backslash between ``<`` and ``|`` so that the text cannot contain a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


class _WindowGrid:
    """Column expressions that map token offsets to cells and windows, given a system turn of ``reserved`` tokens."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.room = F.greatest(budget - F.col("reserved"), F.lit(1))
        self.overlap = F.least(F.lit(history), F.floor(self.room / 2))
        self.stride = self.room - self.overlap

    def cell_of(self, offset: Column) -> Column:
        """Return the cell index of an offset. The first cell spans the full budget, as its window repeats no context."""
        return F.greatest(F.ceil((offset - self.budget) / self.stride), F.lit(0))

    def window_of(self, start: Column, stop: Column) -> Column:
        """Return a turn's window index. One that starts before the overlap is isolated so the rest of its cell fits."""
        cell = self.cell_of(stop)
        needs_own_window = (cell > 0) & (
            start < self.budget + (cell - 1) * self.stride - self.overlap
        )
        return 2 * cell - needs_own_window.cast("int")


def _count_turn_tokens(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each ``turn`` as a struct that sorts in conversation order, with its token count in ``tokens``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    return turns.select(
        "conv_id",
        F.struct(
            turn_number.alias("number"), role.alias("role"), text.alias("text")
        ).alias("turn"),
        (
            F.greatest(count_tokens(escape(text)).cast("bigint"), F.lit(0))
            + _TEMPLATE_TOKENS
        ).alias("tokens"),
    )


def _add_turn_offsets(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``start`` token offset and ``reserved`` system tokens, using a single ``section``."""
    cumulative_window = (
        Window.partitionBy("conv_id").orderBy("turn").rowsBetween(*_CUMULATIVE_FRAME)
    )
    return turns_df.withColumns(
        {
            "position": F.count("*").over(cumulative_window) - 1,
            "start": F.sum("tokens").over(cumulative_window) - F.col("tokens"),
            "reserved": F.first(F.expr("IF(turn.role = 'system', tokens, 0)")).over(
                cumulative_window
            ),
            "section": F.lit(0),
            "is_copy": F.lit(False),
        }
    )


def _add_turn_offsets_by_section(
    turns_df: DataFrame, grid: _WindowGrid, cells_per_section: int
) -> DataFrame:
    """Like :func:`_add_turn_offsets`, but split into sections. Turns replicated as context are flagged ``is_copy``."""

    def get_section(offset: Column) -> Column:
        return F.floor(grid.cell_of(offset) / cells_per_section)

    offsets_df = materialize_result(
        turns_df.sparkSession, lambda: _bucketed_prefix_sum(turns_df), compress=True
    )
    is_system = (F.col("position") == 0) & (F.col("turn.role") == "system")
    system_df = materialize(
        offsets_df.filter(is_system).withColumn("reserved", F.col("tokens"))
    )
    joined_df = offsets_df.join(
        system_df.select("conversation", "reserved"), "conversation", "left"
    ).fillna(0, "reserved")

    # A turn can only be history for windows that end within grid.room tokens of its start.
    own_section, last_section = (
        get_section(F.col("start") + span)
        for span in (F.col("tokens"), F.greatest("tokens", grid.room))
    )
    non_system_df = joined_df.filter(~is_system).withColumn(
        "section", F.explode(F.sequence(own_section, last_section))
    )
    section_system_df = (
        joined_df.select("conversation", own_section.alias("section"))
        .distinct()
        .join(system_df, "conversation")
    )
    return non_system_df.unionByName(section_system_df).withColumn(
        "is_copy", F.col("section") != own_section
    )


def _bucketed_prefix_sum(turns_df: DataFrame) -> DataFrame:
    """Add ``position``, ``start`` and a non-null ``conversation`` key without moving a conversation to one partition."""
    turn_bucket = F.floor(F.col("turn.number") / _TURNS_PER_BUCKET)
    turns_df = turns_df.withColumns(
        {"conversation": F.struct("conv_id"), "stretch": turn_bucket}
    )
    # Buckets skewed by many duplicate turn numbers are split further, following the tie-break order.
    skewed_df = materialize(
        turns_df.groupBy("conversation", "stretch")
        .count()
        .filter(F.col("count") > 4 * _TURNS_PER_BUCKET)
    )
    turns_df = turns_df.join(skewed_df, ["conversation", "stretch"], "left")
    tiebreak_key = F.struct(
        "turn.number", "turn.role", F.substring("turn.text", 1, _SORT_PREFIX_CHARS)
    )
    bucket_key = F.struct("stretch", F.when(F.isnotnull("count"), tiebreak_key))
    aggregations = {"position": ("sum", F.lit(1)), "start": ("sum", F.col("tokens"))}
    return with_running(
        turns_df, ["conversation"], "turn", bucket_key, aggregations
    ).drop("stretch", "count")


def _build_windows(offsets_df: DataFrame, grid: _WindowGrid) -> DataFrame:
    """Concatenate each window's new turns, prepend the repeated context, and compute the loss spans."""
    text_stop = F.col("chars") - len(TURN_END)
    target_span = F.struct(
        (text_stop - F.col("text_chars")).alias("start"), text_stop.alias("stop")
    )
    new_turns_df = _with_context(offsets_df, grid).filter(~F.col("is_copy"))
    windows_df = new_turns_df.groupBy("conv_id", "section", "reserved", "window").agg(
        F.min("position").alias("first_turn"),
        F.min("start").alias("start"),
        F.sum("tokens").alias("tokens"),
        F.min(F.col("chars") - F.length("shown")).alias("origin"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "shown")))["shown"], ""
        ).alias("shown"),
        F.sort_array(F.collect_list(F.when(F.col("is_target"), target_span))).alias(
            "targets"
        ),
        F.collect_list("system").alias("system"),
        F.flatten(F.collect_list("recent")).alias("recent"),
    )
    history_start = F.greatest(
        F.col("start") - grid.overlap,
        F.col("start") + F.col("tokens") - grid.room,
        "reserved",
    )
    windows_df = windows_df.withColumn(
        "repeated",
        F.concat("system", F.filter("recent", lambda t: t["start"] >= history_start)),
    )
    context_text = F.array_join("repeated.shown", "")
    n_tokens = F.aggregate(
        "repeated.tokens", "tokens", lambda total, tokens: total + tokens
    )
    windows_df = windows_df.withColumns(
        {"n_tokens": n_tokens, "shift": F.length(context_text) - F.col("origin")}
    )
    return windows_df.select(
        "conv_id",
        "first_turn",
        F.array_size("repeated").cast("bigint").alias("n_repeated"),
        "n_tokens",
        (F.col("n_tokens") > grid.budget).alias("over_budget"),
        F.concat(context_text, "shown").alias("text"),
        F.expr(
            "transform(targets, t -> struct(t.start + shift AS start, t.stop + shift AS stop)) AS loss_spans"
        ),
    )


def _with_context(offsets_df: DataFrame, grid: _WindowGrid) -> DataFrame:
    """Render turns as ``shown``, assign their ``window``, and add ``system`` and ``recent`` to each window's first turn."""
    rendered_df = offsets_df.withColumn("text", escape(F.col("turn.text"))).withColumns(
        {
            "shown": F.concat(
                F.lit(TURN_START),
                F.url_encode("turn.role"),
                F.lit("\n"),
                "text",
                F.lit(TURN_END),
            ),
            "text_chars": F.length("text"),
            "is_target": F.col("turn.role") == "assistant",
            "window": grid.window_of(F.col("start"), F.col("start") + F.col("tokens")),
        }
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy("start")
    cumulative_window = section_window.rowsBetween(*_CUMULATIVE_FRAME)
    history_window = section_window.rangeBetween(-max(grid.history, 1), -1)
    is_system = (F.col("position") == 0) & (F.col("reserved") > 0)
    turn = F.struct("start", "tokens", "shown")
    is_window_start = F.col("window") != F.lag("window").over(section_window)
    return rendered_df.withColumns(
        {
            "chars": F.sum(F.length("shown")).over(cumulative_window),
            "system": F.when(
                is_window_start,
                F.first(F.when(is_system, turn)).over(cumulative_window),
            ),
            "recent": F.when(
                is_window_start,
                F.collect_list(F.when(F.col("tokens") <= grid.history, turn)).over(
                    history_window
                ),
            ),
        }
    )
