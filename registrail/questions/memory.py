"""Rolling conversation memory: the most recent queries that succeeded and returned rows.

Memory is scoped to the session, so it persists when the country changes. Repaired statements are
stored like any other, with the original question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from registrail.functions.text import format_template, strip
from registrail.operators.keyed import join_lookup, stack, with_key_in
from registrail.operators.ordered import scan, reverse_running_sum, running_sum
from registrail.schemas import ATTEMPT_KEY, TURN_KEY
from registrail.sources.scratch import materialize

DEFAULT_MEMORY_SIZE = 3
LARGEST_MEMORY_SIZE = 2**31 - 1
PREVIEW_ROWS = 5
# A position in a session, given by the running entry count. Turns with the same key share a memory.
MEMORY_LOOKUP_KEY = ["session_id", "number"]

# Templates for a prompt's history section: a header, then one block per memory entry.
HISTORY_HEADER = "\nPrevious Query History:\n"
HISTORY_BLOCK = "\nQuery {slot}:\nUser Question: {question}\nSQL Used: {sql_text}\nResult Preview:\n{preview}\n"


def is_remembered(attempt: Column | None = None) -> Column:
    """Return whether an attempt (the current row by default) qualifies for session memory."""
    get_field = col if attempt is None else attempt.getField
    return get_field("ok") & (size(get_field("result_rows")) > 0)


def preview(result_rows: Column | str = "result_rows") -> Column:
    """Format the first rows of an attempt's result, one per line."""
    return array_join(F.slice(result_rows, 1, PREVIEW_ROWS), "\n", "")


def entry_of(attempt: Column) -> Column:
    """Build a memory entry struct from an attempt. Entries sort in creation order."""
    fields = [
        attempt[name].alias(name) for name in (*ATTEMPT_KEY, "question", "sql_text")
    ]
    return struct(*fields, preview(attempt["result_rows"]).alias("preview"))


def newest(entries: Column, memory_size: Column) -> Column:
    """Return up to ``memory_size`` entries from the end of the array."""
    num_retained = least(size(entries), memory_size).cast("int")
    return F.slice(entries, size(entries) - num_retained + 1, num_retained)


def history_text(entries: Column) -> Column:
    """Format entries as a prompt's history section, or an empty string if there are none."""

    def format_entry(entry: Column, index: Column) -> Column:
        fields = {name: entry[name] for name in ("question", "sql_text", "preview")}
        return format_template(HISTORY_BLOCK, slot=index + 1, **fields)

    text = concat(lit(HISTORY_HEADER), array_join(transform(entries, format_entry), ""))
    return when(size(entries) > 0, text).otherwise("")


def build_result_previews(log: DataFrame) -> DataFrame:
    """Build a result preview for each attempt that qualifies for memory."""
    row_count = size("result_rows")
    return (
        log.filter(is_remembered())
        .select(
            *ATTEMPT_KEY,
            row_count.alias("row_count"),
            least(row_count, lit(PREVIEW_ROWS)).alias("preview_rows"),
            preview().alias("preview"),
            (row_count > PREVIEW_ROWS).alias("truncated"),
        )
        .distinct()
    )


def extract_entries(log: DataFrame) -> DataFrame:
    """Extract memory entries from a query log. Duplicate log rows are preserved."""
    attempts = log.filter(is_remembered()).select(struct("*").alias("attempt"))
    return attempts.select(entry_of(col("attempt")).alias("entry")).select("entry.*")


def with_memory_size(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``memory_size``: the session's setting if it is an integer, otherwise the default."""
    raw_size = strip("memory_size")
    clamped_size = least(
        greatest(raw_size.try_cast("double"), lit(0)), lit(LARGEST_MEMORY_SIZE)
    )
    session_sizes = sessions.filter(raw_size.rlike(r"\A[+-]?[0-9]+\z")).select(
        "session_id", clamped_size.cast("bigint").alias("memory_size")
    )
    return df.join(session_sizes, "session_id", "left").fillna(
        DEFAULT_MEMORY_SIZE, ["memory_size"]
    )


def lookup_turn_memory(
    turns: DataFrame, entries: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one row per distinct turn and memory ``entry``, where ``slot`` 1 is the oldest."""
    numbered_turns, numbered_entries = _number_turns_and_entries(turns, entries)
    return _lookup_memory_at(numbered_turns, numbered_entries, sessions).select(
        *turns.columns, "slot", "entry"
    )


def with_memory(turns: DataFrame, entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Deduplicate turns and add a ``memory`` array of entries, oldest first."""
    numbered_turns, numbered_entries = _number_turns_and_entries(turns, entries)
    # Each collected list is bounded by the session's memory size and goes into one prompt anyway.
    memories = (
        _lookup_memory_at(
            numbered_turns.select(*MEMORY_LOOKUP_KEY).distinct(),
            numbered_entries,
            sessions,
        )
        .groupBy(*MEMORY_LOOKUP_KEY)
        .agg(sort_array(collect_list(struct("slot", "entry"))).alias("memory"))
    )
    return join_lookup(numbered_turns, memories, MEMORY_LOOKUP_KEY, "left").select(
        *turns.columns, coalesce("memory.entry", array()).alias("memory")
    )


def with_history(
    turns: DataFrame, entries: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Deduplicate turns and add each prompt's ``history_text`` and its ``memory_turns``."""
    return with_memory(turns, entries, sessions).select(
        *turns.columns,
        history_text(col("memory")).alias("history_text"),
        col("memory.turn").alias("memory_turns"),
    )


def get_latest_entries(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the distinct entries in memory after each session's last turn, with their ``slot``."""
    one = lit(1)
    ranked = scan(
        entries.distinct(),
        ["session_id"],
        ["turn", "attempt"],
        like=entries,
        number=running_sum(one),
        age=reverse_running_sum(one),
    )
    slot = least(col("number"), col("memory_size") - col("age") + 1)
    return (
        with_memory_size(ranked, sessions)
        .filter(slot >= 1)
        .select(*entries.columns, slot.cast("int").alias("slot"))
    )


def _number_turns_and_entries(
    turns: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``number`` to turns (count of preceding entries) and entries (sequence number)."""
    turn_events = turns.select(*TURN_KEY, struct(*turns.columns).alias("asked"))
    entry_events = entries.select(*ATTEMPT_KEY, struct(*entries.columns).alias("entry"))
    matching_entry_events = with_key_in(entry_events, turns, ["session_id"])
    # A turn has a null attempt number, so it sorts before its own entries.
    timeline = materialize(
        scan(
            stack([turn_events, matching_entry_events]).distinct(),
            ["session_id"],
            ["turn", "attempt"],
            like=stack([turn_events, entry_events]),
            number=running_sum(isnotnull("entry").cast("bigint")),
        )
    )
    return (
        timeline.filter(isnull("attempt")).select("asked.*", "number"),
        timeline.filter(isnotnull("attempt")).select(*MEMORY_LOOKUP_KEY, "entry"),
    )


def _lookup_memory_at(
    positions: DataFrame, numbered_entries: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return one row per session position and memory ``entry``, with a 1-based ``slot``.

    Each memory is a short range of entry numbers, fetched with an equi-join. This avoids a
    quadratic self-join and keeps a long session from being processed by a single task.
    """
    num_retained = least("number", "memory_size")
    slots = (
        with_memory_size(positions, sessions)
        .filter(num_retained > 0)
        .withColumn("slot", explode(sequence(lit(1), num_retained.cast("int"))))
        .withColumn("wanted", col("number") - num_retained + col("slot"))
    )
    return slots.join(
        numbered_entries.withColumnRenamed("number", "wanted"), ["session_id", "wanted"]
    )
