"""As-of join that matches each event to the latest state at or before its time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import lookup_join
from docketry.operators.ranking import first_per_key
from docketry.operators.running import OrderedGroups, max_preceding
from docketry.runtime import union_all


def asof_join(
    events: DataFrame, states: DataFrame, key: str, time_col: str, tie: str
) -> DataFrame:
    """Add `state`, a struct of the latest state row at or before each event's time.

    `time_col` must be numeric. Ties are broken by the highest value of `tie`. `state` is null if
    there is no match or the key is null. Events and states are unioned into one timeline per key,
    so an event is never paired with more than one state.
    """
    payload = F.struct(
        *(name for name in states.columns if name not in (key, time_col))
    )
    deduped_states = first_per_key(states, [key, time_col], [F.desc(tie)])
    timeline = union_all(
        [
            deduped_states.select(
                key, time_col, F.lit(False).alias("is_event"), payload.alias("state")
            ),
            events.select(key, time_col, F.lit(True).alias("is_event")).distinct(),
        ]
    )
    timeline = timeline.dropna(subset=[key, time_col])
    timestamped_state = F.when(~F.col("is_event"), F.struct(time_col, "state"))
    state_lookup = (
        OrderedGroups.sized_for(timeline, [key], time_col)
        .accumulate(
            timeline, then_by=["is_event"], last=max_preceding(timestamped_state)
        )
        .where(F.col("is_event") & F.col("last").isNotNull())
        .select(key, time_col, "last.state")
    )
    return lookup_join(events, state_lookup, [key, time_col], "left")
