"""Bursts of consultations: patients who consulted on several days within a short window.

The unit is a consultation day, one distinct (patid, entry_date). A day's trailing count ``n``
is the number of the patient's days in ``[day - (window - 1), day]``. Within a reporting period
each patient's days are gathered into one sorted set by a partially aggregated ``collect_set``
(at most the period's calendar days, however many rows the patient has), and the counts and
burst levels are computed inside that row: one shuffle, no sort. Episodes over a whole history
use the same sets, which hold at most the calendar days of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period
from cohortscan.functions.predicates import is_consultation
from cohortscan.model import BURST_LEVELS, Period

# Trailing window of the consultation rule, in days: the day itself and the six before it.
BURST_WINDOW_DAYS = 7
# Fewest consultation days in the window for a day to be a hit of the rule.
BURST_AT_LEAST = 3


def consultation_records(records: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Records that are consultations, over all history; columns unchanged."""
    return records.where(is_consultation(ignore_case=ignore_case))


def consultation_rows(records: DataFrame, period: Period | None, ignore_case: bool = False) -> DataFrame:
    """(patid, entry_date) of consultations with a date, in the period if one is given."""
    rows = consultation_records(records, ignore_case).where(F.col("entry_date").isNotNull())
    if period is not None:
        rows = rows.where(in_period("entry_date", period))
    return rows.select("patid", "entry_date")


def consultation_days(records: DataFrame, period: Period | None, ignore_case: bool = False) -> DataFrame:
    """Distinct (patid, entry_date) consultation days; the period filter comes first."""
    return consultation_rows(records, period, ignore_case).distinct()


def _trailing_window(by: Sequence[str], days: int) -> Window:
    return (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("entry_date"))
        .rangeBetween(-(days - 1), 0)
    )


def day_sets(rows: DataFrame, by: Sequence[str] = ("patid",)) -> DataFrame:
    """(*by, days): each group's distinct entry dates as a sorted array.

    ``collect_set`` is partially aggregated in every scan task, so this is the only shuffle of
    the burst rule, and a patient holding a large share of all rows sends one small set per
    task. A set holds at most the calendar days of the period it was filtered to.
    """
    return rows.groupBy(*by).agg(F.array_sort(F.collect_set("entry_date")).alias("days"))


def trailing_counts(days: F.Column, window: int) -> F.Column:
    """For each day of a sorted day array, (entry_date, n) with n the days in its window."""
    return F.transform(
        days,
        lambda d: F.struct(
            d.alias("entry_date"),
            F.size(F.filter(days, lambda x: (x <= d) & (x > F.date_sub(d, window)))).cast("bigint").alias("n"),
        ),
    )


def trailing_active_days(
    days: DataFrame, window: int = BURST_WINDOW_DAYS, by: Sequence[str] = ("patid",)
) -> DataFrame:
    """Each distinct day with ``n``, the days of its group in the ``window`` days ending on it.

    ``days`` may hold repeated (group, day) rows; they count once.
    """
    sets = day_sets(days, by)
    return sets.select(*by, F.inline(trailing_counts(F.col("days"), window)))


def trailing_active_days_windowed(
    days: DataFrame, window: int = BURST_WINDOW_DAYS, by: Sequence[str] = ("patid",)
) -> DataFrame:
    """The same count as a range-framed window over distinct days (no per-group arrays).

    Suits groups with very many days, such as a patient's whole history.
    """
    n = F.count(F.lit(1)).over(_trailing_window(by, window))
    return days.select(*by, "entry_date").distinct().select(*by, "entry_date", n.alias("n"))


def burst_hits(trailing: DataFrame, at_least: int = BURST_AT_LEAST) -> DataFrame:
    """Days ending a window with at least ``at_least`` days. Overlapping windows stay separate."""
    return trailing.where(F.col("n") >= at_least)


def bursts(
    records: DataFrame,
    period: Period,
    window: int = BURST_WINDOW_DAYS,
    at_least: int = BURST_AT_LEAST,
) -> DataFrame:
    """The consultation rule's hits: (patid, entry_date, n) with ``n >= at_least``."""
    rows = consultation_rows(records, period)
    return burst_hits(trailing_active_days(rows, window), at_least)


def preceding_day_pairs(days: DataFrame, window: int = BURST_WINDOW_DAYS) -> DataFrame:
    """Pairs of a patient's days with the earlier 1 to ``window - 1`` days before the later.

    Each day is paired, inside its patient's day set, with the earlier days of its window, so the
    output is bounded by ``window - 1`` pairs per day and needs no join.
    """
    sets = day_sets(days)

    def pairs_ending(d: F.Column) -> F.Column:
        earlier = F.filter("days", lambda x: (x < d) & (x > F.date_sub(d, window)))
        return F.transform(earlier, lambda e: F.struct(e.alias("earlier_date"), d.alias("later_date")))

    return sets.select("patid", F.inline(F.flatten(F.transform("days", pairs_ending))))


def patient_burst_levels(
    days: DataFrame,
    levels: Sequence[int] = BURST_LEVELS,
    by: Sequence[str] = ("patid",),
    window: int = BURST_WINDOW_DAYS,
) -> DataFrame:
    """Per patient with a hit at the lowest level, ``h_k``: burst days with ``n >= k``.

    Computed from each patient's day set in the task that holds it, so the levels need no
    shuffle beyond :func:`day_sets`. Levels are cumulative.
    """
    return burst_levels_of_sets(day_sets(days, by), levels, by, window)


def burst_levels_of_sets(
    sets: DataFrame,
    levels: Sequence[int] = BURST_LEVELS,
    by: Sequence[str] = ("patid",),
    window: int = BURST_WINDOW_DAYS,
) -> DataFrame:
    """:func:`patient_burst_levels` of day sets that are at hand, one row per group."""
    ns = F.transform(trailing_counts(F.col("days"), window), lambda t: t["n"])
    out = sets.select(*by, ns.alias("_n")).select(
        *by, *[F.size(F.filter("_n", lambda n: n >= k)).cast("bigint").alias(f"h_{k}") for k in levels]
    )
    return out.where(F.col(f"h_{min(levels)}") > 0)


def burst_ends_of_sets(
    sets: DataFrame,
    levels: Sequence[int] = BURST_LEVELS,
    by: Sequence[str] = ("patid",),
    window: int = BURST_WINDOW_DAYS,
) -> DataFrame:
    """(*by, entry_date, from_k ...): days that end a burst, for sets of days at hand.

    ``from_k`` is the first of the latest ``k`` days, the day itself included, or null if they do not
    fit in the window. So a period that begins later than ``from_k`` has no burst of level ``k`` there.
    Days are looked up by their place in the sorted set, in linear time.
    """

    def began(day: F.Column, place: F.Column, k: int) -> F.Column:
        first = F.get("days", place - (k - 1))
        return F.when(first > F.date_sub(day, window), first)

    ends = F.transform("days", lambda d, i: F.struct(d.alias("entry_date"), *[began(d, i, k).alias(f"from_{k}") for k in levels]))
    return sets.select(*by, F.inline(F.filter(ends, lambda e: e[f"from_{min(levels)}"].isNotNull())))


def consultation_days_per_patient(trailing: DataFrame) -> DataFrame:
    """Per patient: days, first and last day, and the densest window's ``n``."""
    return trailing.groupBy("patid").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("entry_date").alias("first_day"),
        F.max("entry_date").alias("last_day"),
        F.max("n").alias("max_n"),
    )


def consultation_episodes(days: DataFrame, max_gap: int = BURST_WINDOW_DAYS - 1) -> DataFrame:
    """Chains of a patient's days where consecutive days are at most ``max_gap`` days apart.

    Each patient's distinct days are gathered into one sorted set (one partially aggregated
    shuffle; a set holds at most the calendar days of the history); an episode starts at the
    first day and at every day more than ``max_gap`` days after the one before, and each
    episode runs to the day before the next start, all found inside the row in linear time.
    """
    sets = day_sets(days)
    n = F.size("days")
    starts = F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: (i == 0) | (F.datediff(F.get("days", i), F.get("days", i - 1)) > max_gap),
    )
    with_starts = sets.select("patid", "days", starts.alias("_starts"))
    s = F.col("_starts")

    def episode(j: F.Column) -> F.Column:
        first = F.get(s, j)
        after = F.coalesce(F.get(s, j + 1), F.size("days"))
        return F.struct(
            F.get("days", first).alias("episode_start"),
            F.get("days", after - 1).alias("episode_end"),
            (after - first).cast("bigint").alias("days"),
        )

    episodes = F.transform(F.sequence(F.lit(0), F.size(s) - 1), episode)
    return with_starts.select("patid", F.inline(episodes))


def _at_least(k: int):
    """Predicate ``n >= k`` for ``filter``; a one-argument function, as ``filter`` passes the
    element index to two-argument ones."""
    return lambda n: n >= k


def burst_window_sweep(
    days: DataFrame, windows: Sequence[int] = (3, 7, 14, 28), max_level: int = 7
) -> DataFrame:
    """Hits and patients for every window length ``w`` and level ``2 <= k <= min(w, max_level)``.

    Per patient, the trailing counts of every window length are computed from the patient's day
    set and the hits of every (w, k) counted; one global aggregate then sums them. Every (w, k)
    gives a row, zeros kept.
    """
    grid = [(w, k) for w in windows for k in range(2, min(w, max_level) + 1)]
    sets = day_sets(days)
    per_window = sets.select(
        "patid",
        *[F.transform(trailing_counts(F.col("days"), w), lambda t: t["n"]).alias(f"n_{w}") for w in windows],
    )
    per_patient = per_window.select(
        "patid",
        *[F.size(F.filter(f"n_{w}", _at_least(k))).alias(f"h_{w}_{k}") for w, k in grid],
    )
    totals = per_patient.agg(
        *[F.coalesce(F.sum(f"h_{w}_{k}"), F.lit(0)).alias(f"e_{w}_{k}") for w, k in grid],
        *[F.count_if(F.col(f"h_{w}_{k}") > 0).alias(f"p_{w}_{k}") for w, k in grid],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(w).alias("window_days"),
                F.lit(k).alias("level"),
                F.col(f"e_{w}_{k}").cast("bigint").alias("events"),
                F.col(f"p_{w}_{k}").cast("bigint").alias("patients"),
            )
            for w, k in grid
        ]
    )
    return totals.select(F.inline(rows))
