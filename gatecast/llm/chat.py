"""Format conversations as training windows that fit a token budget, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Cumulative token counts determine
the window boundaries, which always fall between turns. Every window starts with the conversation's
system turn and repeats some history before its new turns. The loss mask covers only assistant text
in the new turns, so each response is trained on exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
)

from gatecast.plans.lookup import LookupTable, look_up
from gatecast.plans.ranking import running_total
from gatecast.plans.staging import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn template overhead: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5

# Fallback when tokenizer counts are missing. Each match is one token: up to four letters, or any other character.
APPROX_TOKEN_PATTERN = r"(?s) ?(?:\p{L}{1,4}|.)"


def escape(text: Column) -> Column:
    """Prevent marker injection by inserting a backslash into ``<|`` and already escaped forms such as ``<\\|``."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


@dataclass(frozen=True)
class ChatFormatter:
    """Splits conversations into windows of at most ``budget`` tokens.

    A window repeats up to ``history_turns`` turns totalling at most ``history_tokens``, or fewer
    if needed to fit its first new turn. Turns are never truncated: one that does not fit alongside
    the system turn gets its own window, flagged as ``over_budget``.

    Conversations longer than ``segment_turns`` are split into segments of that size and formatted in
    parallel tasks. Each segment starts a new window, with the system turn and history as usual.
    """

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("history_turns must be at least 0 and below segment_turns")

    def format(self, turns: DataFrame, tokens: Column | str | None = None) -> DataFrame:
        """Return ``conv_id, segment, first_turn, n_repeated, n_tokens, over_budget, text, loss_spans`` per window.

        ``turns`` must have ``conv_id, turn, role, text``. ``tokens`` gives each text's token count,
        which is estimated if missing. ``first_turn`` is the zero-based index of the window's first
        new turn in the conversation, and ``n_repeated`` counts the turns before it in the window.
        Each loss span has a zero-based ``start`` and a ``length``, in code points. ``segment`` is
        null for unsegmented conversations. Grouping by ``conv_id, segment`` requires no shuffle.

        Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by
        role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
        form one conversation. Other columns are ignored.
        """
        text = coalesce("text", lit(""))
        estimate = regexp_count(text, lit(APPROX_TOKEN_PATTERN))
        turns = turns.select(
            "conv_id",
            struct(isnull("turn"), "turn").alias("turn"),
            coalesce("role", lit("")).alias("role"),
            text.alias("text"),
            (
                (estimate if tokens is None else coalesce(tokens, estimate))
                + TEMPLATE_TOKENS
            ).alias("tokens"),
        )
        return self._render(self._choose_windows(self._gather(self._segments(turns))))

    def _segments(self, turns: DataFrame) -> DataFrame:
        """Add ``segment`` and the position within it, ``place``, which is negative for turns from earlier segments."""
        size = self.segment_turns
        turn_counts = turns.groupBy(struct("conv_id").alias("conversation")).count()
        long_conversations = stage(
            turn_counts.where(col("count") > size), "long-conversations"
        )
        n_long_turns = long_conversations.agg(F.sum("count")).first()[0]
        default_columns = {
            "segment": lit(None).cast("long"),
            "place": lit(0).cast("long"),
        }
        if not n_long_turns:
            return turns.withColumns(default_columns)

        turns = look_up(
            turns,
            {"count": ("struct(conv_id)", LookupTable.measure(long_conversations))},
        )
        long_turns = turns.where("count IS NOT NULL").withColumn(
            "conversation", struct("conv_id")
        )
        ranked = running_total(
            long_turns,
            by=["conversation"],
            order=["turn", "role", "text"],
            max_rows=n_long_turns,
        )
        segment_columns = {
            "segment": expr(f"(running - 1) DIV {size}"),
            "place": expr(f"(running - 1) % {size}"),
        }
        segmented = stage(ranked.withColumns(segment_columns), "segments")

        history = segmented.where(
            f"place >= {size - self.history_turns} AND (segment + 1) * {size} < total"
        )
        history = history.withColumns(
            {"segment": col("segment") + 1, "place": col("place") - size}
        )
        system = segmented.where("running = 1 AND role = 'system'")
        system = LookupTable.measure(
            system.select("conversation", struct("turn", "role", "text", "tokens"))
        )
        system = look_up(
            segmented.where("place = 0 AND segment > 0"),
            {"system": ("conversation", system)},
        )
        system = system.where("system IS NOT NULL").selectExpr(
            "conv_id", "system.*", "segment", f"-{size}L AS place"
        )

        unsegmented = turns.where("count IS NULL").withColumns(default_columns)
        unsegmented, segmented, history = (
            df.select(system.columns) for df in (unsegmented, segmented, history)
        )
        return unsegmented.union(segmented).union(history).union(system)

    def _gather(self, turns: DataFrame) -> DataFrame:
        """Collect each segment's rendered turns into one sorted array, with cumulative token and character counts."""
        header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
        body = escape(col("text"))
        turns = turns.withColumns(
            {
                "written": concat(header, body, lit(TURN_END)),
                "body_start": length(header),
            }
        )
        segment_window = Window.partitionBy("conv_id", "segment").orderBy(
            "place", "turn", "role", "text"
        )
        cumulative_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        turn = struct(
            (row_number().over(segment_window) - 1).alias("no"),
            (F.sum("tokens").over(cumulative_window) - col("tokens")).alias("before"),
            F.sum("tokens").over(cumulative_window).alias("after"),
            (
                F.sum(length("written")).over(cumulative_window) - length("written")
            ).alias("offset"),
            (col("place") < 0).alias("borrowed"),
            "role",
            "body_start",
            "written",
        )
        segments = turns.select("conv_id", "segment", turn.alias("turn")).groupBy(
            "conv_id", "segment"
        )
        return segments.agg(sort_array(collect_list("turn")).alias("turns")).selectExpr(
            "*",
            "size(filter(turns, t -> t.borrowed)) AS n_borrowed",
            "coalesce(segment, 0) AS n_earlier",
            f"int(turns[0].role = 'system' AND (n_earlier = 0 OR n_borrowed > {self.history_turns})) AS n_system",
            "n_system * turns[0].after AS system_tokens",
        )

    def _choose_windows(self, segments: DataFrame) -> DataFrame:
        """Return one row per window with its ``system`` turn and ``span`` of turns. New turns start at ``first``."""
        available_tokens = f"({self.budget} - system_tokens)"
        history_start = f"""array_min(filter(
            sequence(greatest(t.no - {self.history_turns}, n_system), greatest(t.no, n_system)),
            since -> since >= t.no OR
                t.before - turns[since].before <= {self.history_tokens} AND t.after - turns[since].before <= {available_tokens}
        ))"""
        new_window = f"named_struct('since', {history_start}, 'first', t.no)"
        window_starts = f"""aggregate(
            filter(turns, t -> NOT t.borrowed),
            CAST(array() AS ARRAY<STRUCT<since: INT, first: INT>>),
            (starts, t) -> IF(
                t.after - turns[try_element_at(starts, -1).since].before <= {available_tokens},
                starts,
                array_append(starts, {new_window})
            )
        )"""
        spans = """transform(starts, (own, no) -> named_struct(
            'first', own.first,
            'span', slice(turns, own.since + 1, coalesce(get(starts, no + 1).first, size(turns)) - own.since)
        ))"""
        return segments.withColumn("starts", expr(window_starts)).selectExpr(
            "conv_id",
            "segment",
            f"n_earlier * {self.segment_turns} - n_borrowed AS turns_before",
            "slice(turns, 1, n_system) AS system",
            "system_tokens",
            f"inline({spans})",
        )

    def _render(self, windows: DataFrame) -> DataFrame:
        loss_spans = f"""transform(filter(span, t -> t.no >= first AND t.role = 'assistant'), t -> named_struct(
            'start', length(array_join(system.written, '')) + t.offset - span[0].offset + t.body_start,
            'length', bigint(length(t.written) - t.body_start - {len(TURN_END)})
        ))"""
        return windows.selectExpr(
            "conv_id",
            "segment",
            "turns_before + first AS first_turn",
            "size(filter(concat(system, span), t -> t.no < first)) AS n_repeated",
            "system_tokens + coalesce(try_element_at(span, -1).after - get(span, 0).before, 0) AS n_tokens",
            f"n_tokens > {self.budget} AS over_budget",
            "array_join(concat(system, span).written, '') AS text",
            f"{loss_spans} AS loss_spans",
        )


def parse_new_turns(text: str = "text", n_repeated: str = "n_repeated") -> Column:
    """Parse a window into an array of ``role, text`` structs, excluding repeated turns."""

    def parse_turn(rendered: Column) -> Column:
        parts = split(
            rendered.substr(lit(len(TURN_START) + 1), length(rendered)), "\n", 2
        )
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    rendered_turns = split(text, TURN_END.replace("|", r"\|"))
    return transform(
        F.filter(rendered_turns, lambda turn, i: (i >= col(n_repeated)) & (turn != "")),
        parse_turn,
    )


def extract_loss_texts(text: str = "text", loss_spans: str = "loss_spans") -> Column:
    """Return an array of the unescaped texts covered by a window's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )
