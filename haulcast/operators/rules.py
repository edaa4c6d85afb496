"""Data quality rules for cycle plausibility and training data.

A rule set maps rule names to conditions, in reporting order. A condition that evaluates to null counts as a failure.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.values import all_not_null, parse_boolean
from haulcast.schema import CORE_MEASURES, FLAGS

Rules = Mapping[str, Column]


@dataclass(frozen=True)
class FleetLimits:
    """Operating limits of the fleet's trucks, in litres, hours and tonnes."""

    tank_litres: float = 4542
    max_litres_per_hour: float = 240
    max_cycle_hours: float = 60
    # Plausibility bounds that a cycle must meet before its fuel is allocated to snapshots.
    min_litres: float = 50
    min_tonnes: float = 300
    max_tonnes: float = 8000
    # Threshold for a small refuelling, and the maximum duration and payload it can account for.
    small_fill_litres: float = 1500
    small_fill_hours: float = 11
    small_fill_tonnes: float = 4000
    # Bounds for training rows.
    max_training_tonnes: float = 10000
    max_loaded_hours: float = 48


DEFAULT_FLEET_LIMITS = FleetLimits()
# Required in training rows. Reading them as required skips the NaN guard, allowing predicate pushdown of their bounds.
TRAINING_BOUNDED_COLUMNS = ("quantity", "payload", "elapsed")


def consumption_rate(hours_col: str) -> Column:
    """Return fuel consumption in litres per hour, or null if `hours_col` is zero."""
    return F.try_divide("quantity", hours_col)


def _strictly_between(column: str, low: float, high: float) -> Column:
    return (F.col(column) > low) & (F.col(column) < high)


def plausibility_rules(limits: FleetLimits = DEFAULT_FLEET_LIMITS) -> Rules:
    """Return the rules a cycle must pass before its fuel is allocated to its snapshots."""
    is_small_fill = F.col("quantity") <= limits.small_fill_litres
    return {
        "rate": consumption_rate("elapsed") <= limits.max_litres_per_hour,
        "duration": is_small_fill == (F.col("elapsed") < limits.small_fill_hours),
        "small_fill_payload": ~is_small_fill
        | (F.col("payload") < limits.small_fill_tonnes),
        "quantity": _strictly_between(
            "quantity", limits.min_litres, limits.tank_litres
        ),
        "loaded": F.col("loaded") >= 0,
        "mean_cycle": F.col("mean_cycle") >= 0,
        "payload": _strictly_between("payload", limits.min_tonnes, limits.max_tonnes),
        "elapsed": F.col("elapsed") < limits.max_cycle_hours,
    }


def training_rules(limits: FleetLimits = DEFAULT_FLEET_LIMITS) -> Rules:
    """Return the rules a training row must pass. The bounds are looser because a snapshot may cover only minutes."""
    return {
        "quantity": _strictly_between("quantity", 0, limits.tank_litres),
        "mean_cycle": F.col("mean_cycle") >= 0,
        "payload": _strictly_between("payload", 0, limits.max_training_tonnes),
        "elapsed": F.col("elapsed") < limits.max_cycle_hours,
        "idle_active": (F.col("idle") < F.col("elapsed"))
        & (F.col("active") < F.col("elapsed")),
        "loaded": F.col("loaded").between(0, limits.max_loaded_hours),
        "rate": consumption_rate("elapsed") <= limits.max_litres_per_hour,
        "flags": reduce(
            and_, (parse_boolean(F.col(name)).isNotNull() for name in FLAGS)
        ),
        "complete": all_not_null(("prev_quantity", *CORE_MEASURES)),
    }


def cycle_training_rules(
    since: datetime, limits: FleetLimits = DEFAULT_FLEET_LIMITS
) -> Rules:
    return {"recent": F.col("end_ts") > F.lit(since), **training_rules(limits)}


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def passes(rules: Rules) -> Column:
    return reduce(and_, rules.values())


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null if it passes all rules."""
    return F.coalesce(
        *(F.when(_fails(condition), name) for name, condition in rules.items())
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule, with flag columns cast to 1 or 0."""
    return df.filter(passes(rules)).withColumns(
        {name: parse_boolean(F.col(name)).cast("int") for name in FLAGS}
    )


def compute_rule_funnel(df: DataFrame, rules: Rules) -> DataFrame:
    """For each rule, count the rows that fail it, are first dropped by it and remain after it, in a single scan."""
    failure_patterns = df.groupBy(
        *(_fails(condition).alias(name) for name, condition in rules.items())
    ).count()

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    steps, passed_so_far = [], F.lit(True)
    for rule_no, name in enumerate(rules, start=1):
        steps.append(
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.lit(name).alias("rule_name"),
                count_where(F.col(name)).alias("n_failing"),
                count_where(passed_so_far & F.col(name)).alias("n_dropped"),
                count_where(passed_so_far & ~F.col(name)).alias("n_left"),
            )
        )
        passed_so_far = passed_so_far & ~F.col(name)
    return failure_patterns.agg(F.array(*steps).alias("steps")).select(
        F.inline("steps")
    )
