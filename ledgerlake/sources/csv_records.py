"""Detect CSV record boundaries in parallel, without reading a whole file in a single task.

Quoted values may contain newlines, so a task that starts mid-file can't tell whether it is inside one.
Files are therefore scanned twice. The first scan collects, per split, the few lines that can open or
close a quoted value, which determines each split's initial quote state. The second reads single-line
records in place and shuffles only the lines of multiline records to reassemble them.

A quote opens a quoted value only at the start of a field. Anywhere else it is a literal character.
"""

import json
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import Scratch

# Broadcast the line ids of multiline records up to this count; above it, use a shuffle hash join.
MAX_BROADCAST_LINES = 4_000_000

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# Starting outside quotes, match plain text, complete quoted values and literal quotes, up to an unclosed quote.
_UP_TO_OPEN_QUOTE_PATTERN = (
    rf'[^"]*+(?:(?:(?<=[^,])"|"{_QUOTED_CONTENT_PATTERN}")[^"]*+)*+"'
)
# Match a line that ends inside a quoted value, given that it starts outside or inside one, respectively.
_OPENS_QUOTE_PATTERN = rf"\A{_UP_TO_OPEN_QUOTE_PATTERN}"
_QUOTE_STAYS_OPEN_PATTERN = (
    rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|"{_UP_TO_OPEN_QUOTE_PATTERN})'
)
_SPLIT_STARTS_SCHEMA = "array<struct<place:bigint,first:bigint,last:bigint,opened_before:bigint,is_cut_off:boolean>>"


class CsvRecords:
    """Assembles CSV records from ``lines_df``, which has the columns ``file``, ``split`` and ``text``, in file order.

    ``cut_off`` lists truncated files, which end inside a quoted value. They yield no records, since guessing
    their boundaries could merge separate records.
    """

    def __init__(self, lines_df: DataFrame, scratch: Scratch):
        self._lines = lines_df.selectExpr(
            "*",
            "xxhash64(file, split) AS place",
            "monotonically_increasing_id() AS line",
        )
        self._splits = scratch.keep(_summarize_splits(self._lines))
        self.cut_off: list[str] = []
        self._spanning_lines, split_starts = 0, []
        # Collects only one small row per split, comparable to the split list Spark keeps to plan the scan.
        split_summaries = sorted(self._splits.drop("marks").collect())
        for file, splits in groupby(split_summaries, lambda split: split.file):
            split_starts += self._follow_splits(file, splits)
        starts_array = F.from_json(
            F.lit(json.dumps(split_starts)), _SPLIT_STARTS_SCHEMA
        )
        self._starts = F.broadcast(
            lines_df.sparkSession.range(0, 1, 1, 1).select(F.inline(starts_array))
        )

    def read(self) -> DataFrame:
        """Return one row per record: ``file``, ``is_header`` and ``text``."""
        splits_changed_error = "raise_error('the files or their splits changed while they were read; read them again')"
        lines_df = (
            self._lines.join(self._starts, "place", "left")
            .filter(
                f"if(line >= first AND line <= last, NOT is_cut_off, {splits_changed_error})"
            )
            .selectExpr(
                "file",
                "split",
                "line",
                "split = 0 AND line = first AS is_header",
                "text",
            )
        )
        if not self._spanning_lines:
            return lines_df.drop("split", "line")
        line_map_df = _pieces(
            self._splits.drop("first", "last").join(self._starts, "place")
        )
        line_map_df = line_map_df.hint(
            "broadcast"
            if self._spanning_lines <= MAX_BROADCAST_LINES
            else "shuffle_hash"
        )
        text_expr = "array_join(sort_array(collect_list(struct(split, line, text))).text, chr(10)) AS text"
        multiline_df = (
            lines_df.join(line_map_df, "line")
            .groupBy("file", "opened_at")
            .agg(F.bool_or("is_header"), F.expr(text_expr))
        )
        single_line_df = (
            lines_df.join(line_map_df, "line", "left")
            .filter("opened_at IS NULL")
            .select("file", "is_header", "text")
        )
        return single_line_df.union(multiline_df.drop("opened_at"))

    def _follow_splits(self, file: str, splits: Iterable[Row]) -> list[dict]:
        """Return each split's initial state. ``opened_before`` is the first line of the record it continues, if any."""
        split_starts, opened_at, spanning_line_count = [], None, 0
        for split in splits:
            split_starts.append(
                {
                    "place": split.place,
                    "first": split.first,
                    "last": split.last,
                    "opened_before": opened_at,
                }
            )
            end_state = split.from_outside if opened_at is None else split.from_inside
            spanning_line_count += end_state.lines
            if not end_state.inside:
                opened_at = None
            elif end_state.opened_at is not None:
                opened_at = end_state.opened_at
        if opened_at is None:
            self._spanning_lines += spanning_line_count
        else:
            self.cut_off.append(file)
        return [start | {"is_cut_off": opened_at is not None} for start in split_starts]


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's ``first`` and ``last`` line, quote ``marks``, and end state for both initial quote states."""
    text = F.col("text")
    # Until deduplicated, each mark is packed into an integer: line id, then a bit each for ``opens`` and ``stays_open``.
    packed_mark = (
        F.col("line") * 4
        + text.rlike(_OPENS_QUOTE_PATTERN).cast("int") * 2
        + text.rlike(_QUOTE_STAYS_OPEN_PATTERN).cast("int")
    )
    sorted_marks = (
        "sort_array(collect_list(mark) FILTER (WHERE mark % 4 != 1)) AS marks"
    )
    # Keep only the first of consecutive marks that can only close a quoted value; the rest have no effect.
    deduplicated_marks = (
        "filter(marks, (mark, n) -> n = 0 OR mark % 4 > 0 OR get(marks, n - 1) % 4 > 0)"
    )
    unpacked_mark = (
        "struct(mark DIV 4 AS line, mark % 4 >= 2 AS opens, mark % 2 = 1 AS stays_open)"
    )
    return (
        lines_df.withColumn("mark", F.when(text.contains('"'), packed_mark))
        .groupBy("file", "split", "place")
        .agg(
            F.expr("min(line) AS first"),
            F.expr("max(line) AS last"),
            F.expr(sorted_marks),
        )
        .withColumn(
            "marks", F.expr(f"transform({deduplicated_marks}, mark -> {unpacked_mark})")
        )
        .selectExpr(
            "*",
            f"{_track_quote_state(False)} AS from_outside",
            f"{_track_quote_state(True)} AS from_inside",
        )
    )


def _track_quote_state(starts_in_quotes: bool) -> str:
    """Build the SQL expression for a split's end state.

    ``inside`` is whether the split ends in a quoted value, ``opened_at`` is the last line that starts a
    multiline record, and ``lines`` counts the lines that belong to multiline records.
    """
    return f"""aggregate(
        marks,
        struct({starts_in_quotes} AS inside, CAST(NULL AS bigint) AS opened_at, 0L AS lines),
        (state, mark) -> CASE
            WHEN NOT state.inside AND mark.opens THEN struct(true AS inside, mark.line AS opened_at, state.lines)
            WHEN state.inside AND NOT mark.stays_open THEN struct(
                false AS inside, state.opened_at, state.lines + mark.line - nvl(state.opened_at, first) + 1 AS lines
            )
            ELSE state END,
        state -> struct(
            state.inside, state.opened_at,
            state.lines + if(state.inside, last - nvl(state.opened_at, first) + 1, 0) AS lines
        )
    )"""


def _pieces(splits_df: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to the record's first line, ``opened_at``.

    A mark with ``opens`` equal to ``stays_open`` sets the quote state; any other preserves or toggles it. The current
    state is therefore the last one set, combined with the parity of the toggles since. A sentinel mark before the
    first line sets the split's initial state.
    """
    sentinel_mark = "struct(first - 1 AS line, isnotnull(opened_before) AS opens, isnotnull(opened_before) AS stays_open)"
    window = "OVER (PARTITION BY first ORDER BY line)"
    last_set_state = (
        f"last(if(opens = stays_open, opens != is_flipped, NULL), true) {window}"
    )
    return (
        splits_df.filter("NOT is_cut_off")
        .selectExpr(
            "first",
            "last",
            "opened_before",
            f"inline(concat(array({sentinel_mark}), marks))",
        )
        .selectExpr(
            "*", f"count_if(opens AND NOT stays_open) {window} % 2 = 1 AS is_flipped"
        )
        .selectExpr("*", f"{last_set_state} != is_flipped AS is_inside")
        .selectExpr("*", f"lag(is_inside, 1, false) {window} AS was_inside")
        .filter("is_inside != was_inside")
        .selectExpr("*", f"nvl(lead(line) {window}, last) AS closed_at")
        .filter("is_inside")
        .selectExpr(
            "explode(sequence(greatest(line, first), closed_at))",
            "if(line < first, opened_before, line)",
        )
        .toDF("line", "opened_at")
    )
