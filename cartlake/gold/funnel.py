"""The conversion funnel: session counts and conversion rates for each shopping step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.times import utc_date
from cartlake.operators.skew import HotKeys
from cartlake.runtime import materialize, union_all

STEPS = ("view", "click", "add_to_cart", "checkout", "purchase")


def conversion_funnel(events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Count the sessions that contain each step and that reach it in order, by session start date.

    A session reaches a step at its first matching event at or after the time it reached the
    previous step. Each step needs one join and one min aggregation, over a single event type and
    a shrinking set of sessions, which avoids collecting a session's events in one partition.
    """
    step = F.array_position(F.lit(list(steps)), F.col("event_type")).alias("step")
    step_events = events.select(
        "session_id", F.col("event_timestamp").alias("time"), step
    )
    valid_events = materialize(step_events.dropna(subset=["session_id", "time"]))
    step_numbers = range(1, len(steps) + 1)
    sessions = materialize(
        valid_events.groupBy("session_id").agg(
            utc_date(F.min("time")).alias("session_date"),
            F.expr("min(time) FILTER (WHERE step = 1) AS since"),
            *[F.expr(f"max(if(step = {n}, 1, 0)) AS has_{n}") for n in step_numbers],
        )
    )
    hot_keys = HotKeys.of(valid_events, "session_id")
    reached = sessions.filter("since IS NOT NULL").select(
        "session_id", "session_date", "since"
    )
    step_flags = [sessions.selectExpr("*", "1 AS reached_0", "has_1 AS reached_1")]
    for n in step_numbers[1:]:
        joined = hot_keys.join(
            valid_events.filter(f"step = {n}"), reached, spread_by="time"
        )
        in_order_events = joined.filter("time >= since")
        reached = materialize(
            in_order_events.groupBy("session_id", "session_date").agg(
                F.min("time").alias("since")
            )
        )
        step_flags.append(reached.selectExpr("session_date", f"1 AS reached_{n}"))
    step_structs = ", ".join(
        f"named_struct('step', {n}, 'sessions_with_event', sum(has_{n}), 'sessions_reached', "
        f"coalesce(sum(reached_{n}), 0), 'previous', sum(reached_{n - 1}))"
        for n in step_numbers
    )
    daily_counts = (
        union_all(step_flags)
        .groupBy("session_date")
        .agg(F.expr(f"array({step_structs}) AS steps"))
    )
    return daily_counts.selectExpr("session_date", "inline(steps)").select(
        "session_date",
        "step",
        F.element_at(F.lit(list(steps)), F.col("step")).alias("event_type"),
        "sessions_with_event",
        "sessions_reached",
        F.try_divide("sessions_reached", "previous").alias("conversion_rate"),
    )
