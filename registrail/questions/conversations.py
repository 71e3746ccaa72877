"""Run multi-turn conversations so that every turn is answered with the correct history.

A turn is *resolved* (``is_settled``) once it and all earlier turns have been answered with their
current history. Later turns run speculatively and are rerun if their history changes. Most answers
do not depend on earlier ones, so ``run_speculative_pass`` usually resolves all turns in two passes,
regardless of session length, without any task holding a whole session.

Each turn runs speculatively at most twice, so when answers do depend on each other,
``resolve_turns`` falls back to sequential execution. It keeps only a sliding window of each
session's next turns *pending*. The first of them carries the session's memory, which keeps the
cost per pass constant.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    flatten,
    get,
    inline,
    isnull,
    lead,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from registrail.operators.keyed import absent_from, join_lookup, stack, with_key_in
from registrail.operators.ordered import scan, reverse_running_sum, running_sum
from registrail.questions import memory
from registrail.schemas import TURN_KEY
from registrail.sources.files import empty, read_folders, write_with_metrics
from registrail.sources.scratch import materialize, materialize_with_metrics, new_folder

AskFn = Callable[[DataFrame], DataFrame]
RecallFn = Callable[[DataFrame, DataFrame], DataFrame]

# Unbounded by default: any turn may run speculatively.
DEFAULT_LOOKAHEAD = None
WINDOW_TURNS = 256
MAX_SPECULATIVE_CALLS = 2


def run_conversations(
    turns: DataFrame,
    recall: RecallFn,
    ask: AskFn,
    schema: StructType,
    lookahead: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return each routed turn with its ``memory_turns``, and the final attempts.

    ``recall(turns, attempts)`` adds each turn's ``memory_size`` and the ``memory`` built from the
    log and the attempts. ``ask`` takes turns with a ``history_text`` and a ``history_id``, and
    returns their attempts in ``schema``. At most ``lookahead`` turns per session run in one pass.
    """
    final_df = speculative_df = empty(turns.sparkSession, schema)
    memory_dfs, call_count = [], 0
    if lookahead is None:
        status_df, attempts, converged = run_speculative_pass(
            turns, recall, ask, speculative_df
        )
        if converged:
            return status_df.select(*TURN_KEY, "memory_turns"), attempts
        first_stale_df = (
            status_df.filter("is_stale")
            .groupBy("session_id")
            .agg(F.min("turn").alias("front"))
        )
        turns = join_lookup(turns, first_stale_df, ["session_id"]).filter(
            "turn >= front"
        )
        turns = materialize(turns.drop("front"))
        memory_dfs.append(
            absent_from(status_df.select(*TURN_KEY, "memory_turns"), turns, TURN_KEY)
        )
        final_df, speculative_df = (
            join(attempts, turns, TURN_KEY) for join in (absent_from, with_key_in)
        )
        lookahead = WINDOW_TURNS
        call_count = MAX_SPECULATIVE_CALLS
    attempts_by_turn = speculative_df.groupBy(*TURN_KEY).agg(
        collect_list(struct(*schema.names)).alias("attempts")
    )
    pending_df = (
        recall(turns, final_df)
        .withColumnRenamed("memory", "logged")
        .join(attempts_by_turn, TURN_KEY, "left")
        .withColumn("attempts", coalesce("attempts", array().cast(ArrayType(schema))))
        .withColumn("asks", lit(call_count))
    )
    resolved_df = resolve_turns(materialize(pending_df), ask, lookahead)
    memory_dfs.append(resolved_df.drop("attempts"))
    return stack(memory_dfs), stack([final_df, resolved_df.select(inline("attempts"))])


def run_speculative_pass(
    turns: DataFrame, recall: RecallFn, ask: AskFn, attempts: DataFrame
) -> tuple[DataFrame, DataFrame, bool]:
    """Run all turns speculatively.

    Returns the turns with ``memory_turns``, the attempts, and whether all turns are resolved.
    If they are not, each session is resolved up to its first turn flagged ``is_stale``.
    """
    is_stale = (col("outcome") == "routed") & ~col("history_id").eqNullSafe(
        col("asked_with")
    )
    for call_count in range(MAX_SPECULATIVE_CALLS + 1):
        used_history_df = attempts.filter("attempt = 1").selectExpr(
            *TURN_KEY, "history_id AS asked_with"
        )
        history_df = materialize(
            recall(turns, attempts)
            .withColumn("history_text", memory.history_text(col("memory")))
            .withColumn("history_id", sha2("history_text", 256))
            .withColumn("memory_turns", col("memory.turn"))
            .drop("memory")
        )
        status_df, metrics = materialize_with_metrics(
            history_df.join(used_history_df, TURN_KEY, "left").select(
                *TURN_KEY, "memory_turns", is_stale.alias("is_stale")
            ),
            stale=count_if("is_stale"),
        )
        if not metrics["stale"] or call_count == MAX_SPECULATIVE_CALLS:
            return status_df, attempts, not metrics["stale"]
        stale_df = history_df.join(
            status_df.filter("is_stale").select(*TURN_KEY), TURN_KEY, "left_semi"
        )
        new_attempts = materialize(ask(stale_df))
        old_attempts = with_key_in(attempts, new_attempts, TURN_KEY)
        attempts = stack([absent_from(attempts, new_attempts, TURN_KEY), new_attempts])
        if call_count and _has_same_memory_entries(old_attempts, new_attempts):
            break
    return status_df, attempts, True


def _has_same_memory_entries(old_attempts: DataFrame, new_attempts: DataFrame) -> bool:
    """Check whether both sets of attempts yield the same memory entries, so no history changes."""
    entries = memory.extract_entries(stack([old_attempts, new_attempts]))
    return entries.groupBy(*entries.columns).count().filter("count != 2").isEmpty()


def resolve_turns(turns: DataFrame, ask: AskFn, lookahead: int) -> DataFrame:
    """Compute each turn's ``memory_turns`` and final ``attempts`` using a sliding window.

    ``turns`` holds routed questions with ``memory_size``, ``logged`` (memory from the log and
    resolved turns), ``asks`` (the call count so far) and the ``attempts`` from the latest call.
    """
    if lookahead < 1:
        raise ValueError("At least one turn must be asked in a pass")
    spark, one = turns.sparkSession, lit(1)
    numbered_df = scan(
        turns,
        ["session_id"],
        ["turn"],
        place=running_sum(one),
        left=reverse_running_sum(one),
    )
    empty_memory = array().cast(turns.schema["logged"].dataType.simpleString())
    queued_df = materialize(numbered_df.sortWithinPartitions("place")).withColumn(
        "own", empty_memory
    )
    window_df = queued_df.filter(col("place") <= lookahead + 1)
    folders = []
    while True:
        status_df = _evaluate_pending_turns(window_df, lookahead)
        folders.append(new_folder(spark))
        metric_exprs = {
            "due": count_if("is_due"),
            "wanted": F.min(get("wanted_places", 0)),
        }
        metrics = write_with_metrics(status_df, folders[-1], metric_exprs)
        if not metrics["due"] and metrics["wanted"] is None:
            resolved_df = read_folders(spark, folders, status_df.schema).filter(
                "is_settled"
            )
            return resolved_df.select(*TURN_KEY, "memory_turns", "attempts")
        pending_df = read_folders(spark, folders[-1:], status_df.schema).filter(
            "NOT is_settled"
        )
        dfs = [_answered(pending_df, ask) if metrics["due"] else pending_df]
        if metrics["wanted"] is not None:
            next_keys = pending_df.select(
                "session_id", explode("wanted_places").alias("place")
            )
            remaining_df = queued_df.filter(col("place") >= metrics["wanted"])
            dfs.append(remaining_df.join(next_keys, next_keys.columns, "left_semi"))
        window_df = stack(df.select(*queued_df.columns) for df in dfs)


def _evaluate_pending_turns(turns: DataFrame, lookahead: int) -> DataFrame:
    """Compute each pending turn's history and its ``is_settled`` and ``is_due`` flags.

    On a session's last pending turn, ``wanted_places`` lists the next positions to load.
    """
    window_spec = Window.partitionBy("session_id").orderBy("place")
    position = col("place")
    memory_size = col("memory_size")
    entries = transform(F.filter("attempts", memory.is_remembered), memory.entry_of)
    preceding = collect_list(entries).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stale = (col("outcome") == "routed") & ~col("history_id").eqNullSafe(
        get("attempts.history_id", 0)
    )
    is_last_pending = isnull(lead("place").over(window_spec))
    # Keep the window's last turn pending while more remain, since it carries the memory forward.
    is_blocking = col("is_stale") | (is_last_pending & (col("left") > 1))
    window_start = col("front")
    can_speculate = (position < window_start + lookahead) & (
        col("asks") < MAX_SPECULATIVE_CALLS
    )
    window_end = least(window_start + lookahead, position + col("left") - 1)
    return (
        turns.withColumn(
            "own", concat(first("own").over(window_spec), flatten(preceding))
        )
        .withColumn("own", memory.newest(col("own"), memory_size))
        .withColumn(
            "memory", memory.newest(sort_array(concat("logged", "own")), memory_size)
        )
        .withColumn("history_text", memory.history_text(col("memory")))
        .withColumn("history_id", sha2("history_text", 256))
        .withColumn("is_stale", is_stale)
        .withColumns({"holds_up": is_blocking, "is_last_open": is_last_pending})
        .withColumn("front", F.min(when(col("holds_up"), position)).over(window_spec))
        .withColumns(
            {
                "memory_turns": col("memory.turn"),
                "is_settled": isnull(window_start),
                "is_due": col("is_stale")
                & ((position == window_start) | can_speculate),
                "wanted_places": when(
                    col("is_last_open") & (position < window_end),
                    sequence(position + 1, window_end),
                ),
            }
        )
        .drop("memory", "is_stale", "holds_up", "is_last_open", "front")
    )


def _answered(turns: DataFrame, ask: AskFn) -> DataFrame:
    """Run the turns flagged ``is_due``, replacing their attempts and incrementing ``asks``."""
    attempts_by_turn = ask(turns.filter("is_due")).groupBy(*TURN_KEY)
    new_attempts = attempts_by_turn.agg(collect_list(struct("*")).alias("new"))
    return turns.join(new_attempts, TURN_KEY, "left").withColumns(
        {
            "attempts": coalesce("new", "attempts"),
            "asks": col("asks") + col("is_due").cast("int"),
        }
    )
