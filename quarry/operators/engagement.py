"""Click-through analysis over an impression log: blocklist, per-agent counts, CTR and head share.

All operators take and return DataFrames. Aggregations combine map-side before the shuffle, so a
hot agent (one user agent may hold a large share of all rows) costs one partial row per task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import lenient_number, utc_date
from quarry.functions.sizing import broadcast_if_small

# Blocklists are hand-kept lists; beyond this many lines the anti join shuffles instead.
BLOCKLIST_BROADCAST_ROWS = 200_000


def exclude_keys(df: DataFrame, blocked: DataFrame, key: str = "ua") -> DataFrame:
    """Rows of ``df`` whose ``key`` is not exactly equal to any value of ``blocked[key]``.

    A left anti join: a null key never matches and so is always kept, repeated blocklist lines
    have no extra effect, and repeated rows of ``df`` are kept as often as they occur.
    """
    side = broadcast_if_small(blocked.select(key), BLOCKLIST_BROADCAST_ROWS)
    return df.join(side, on=key, how="left_anti").select(*df.columns)


def loose_key(key: str | Column) -> Column:
    """A key without outer blanks and with the letters A to Z as a to z; all else stays."""
    return F.translate(F.trim(key), ascii_uppercase, ascii_lowercase)


def blocklist_audit(impressions: DataFrame, blocked: DataFrame, key: str = "ua") -> DataFrame:
    """What every distinct blocklist line catches, and what it misses by letter case or outer blanks.

    ``blocked_shows`` counts the impressions of exactly this agent. ``missed_agents`` and
    ``missed_shows`` count agents that no line blocks although they differ from this one only so.
    Redelivered impressions count once. Only impressions that resemble a line are shuffled.
    """
    lines = blocked.select(key).distinct().withColumn("loose", loose_key(key))
    alike = impressions.select("imp_id", key, loose_key(key).alias("loose"))
    alike = alike.join(broadcast_if_small(lines.select("loose"), BLOCKLIST_BROADCAST_ROWS), "loose", "left_semi")
    shows = alike.dropDuplicates(["imp_id"]).groupBy(key, "loose").agg(F.count(F.lit(1)).alias("shows"))
    exact = lines.select(key, F.lit(True).alias("listed"))
    agents = shows.join(exact, key, "left")
    caught = agents.where("listed").select(key, F.col("shows").alias("blocked_shows"))
    missed = agents.where("listed is null").groupBy("loose").agg(
        F.count(F.lit(1)).alias("missed_agents"), F.sum("shows").alias("missed_shows")
    )
    report = lines.join(caught, key, "left").join(missed, "loose", "left")
    return report.select(key, "blocked_shows", "missed_agents", "missed_shows").fillna(0, ["blocked_shows", "missed_agents", "missed_shows"])


def click_summary(df: DataFrame, key: str = "ua", flag: str = "is_click") -> DataFrame:
    """Per key: ``shows`` (rows, whatever the flag) and ``clicks`` (sum of the flag read as a number).

    A flag that does not read as a number adds nothing; a key with no readable flag has 0 clicks.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("shows"),
        F.coalesce(F.sum(lenient_number(flag)), F.lit(0.0)).alias("clicks"),
    )


def column_totals(df: DataFrame, key: str = "ua", flag: str = "is_click") -> DataFrame:
    """One row of whole-table totals: shows, readable flags, clicks, mean flag, distinct keys.

    Totals are first combined per key (map-side, so a hot key costs one row per task) and then
    over the keys; the distinct count is the number of non-null keys, with no second pass.
    """
    value = lenient_number(flag)
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("readable"),
        F.sum(value).alias("total"),
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("shows"),
        F.coalesce(F.sum("readable"), F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("clicks"),
        F.when(F.sum("readable") > 0, F.sum("total") / F.sum("readable")).otherwise(F.lit(0.0)).alias("mean_click"),
        F.count(F.col(key)).alias("agents"),
    )


def daily_ctr(df: DataFrame, key: str = "ua", ts: str = "shown_at", flag: str = "is_click") -> DataFrame:
    """Per key and UTC day of ``ts``: shows, clicks and ``ctr = clicks / shows``."""
    return (
        df.groupBy(key, utc_date(ts).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("shows"),
            F.coalesce(F.sum(lenient_number(flag)), F.lit(0.0)).alias("clicks"),
        )
        .withColumn("ctr", F.col("clicks") / F.col("shows").cast("double"))
    )


def ctr_with_support(summary: DataFrame, min_shows: int = 5) -> DataFrame:
    """Keys with ``shows > min_shows`` (strict), with ``ctr = clicks / shows``."""
    return summary.where(F.col("shows") > F.lit(min_shows)).withColumn(
        "ctr", F.col("clicks") / F.col("shows").cast("double")
    )


def top_by_ctr(ctr: DataFrame, k: int = 5, key: str = "ua") -> DataFrame:
    """The ``k`` rows with the highest CTR, ties by key (code-point order, null first), ranked from 1.

    ``row_number() <= k`` over one ordering is planned with a per-partition group limit before
    the single-partition window, so only ``k`` rows per task move.
    """
    order = Window.orderBy(F.desc("ctr"), F.col(key).asc_nulls_first())
    ranked = ctr.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), key, "shows", "clicks", "ctr")


def _shows_groups(summary: DataFrame) -> DataFrame:
    """One row per distinct ``shows`` value with its running total from the heaviest down.

    There are fewer distinct ``shows`` values than ``sqrt(2 * total shows)``, so the
    single-partition window runs over a small table instead of over every key.
    """
    groups = summary.groupBy("shows").agg(F.sum("shows").alias("group_shows"))
    running = Window.orderBy(F.desc("shows")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return groups.select(
        "shows",
        F.sum("group_shows").over(running).alias("cum_shows"),
        F.sum("group_shows").over(Window.partitionBy()).alias("total_shows"),
    )


def cumulative_shows(summary: DataFrame, key: str = "ua") -> DataFrame:
    """Running total of ``shows`` from the heaviest key down; tied keys share one total."""
    groups = _shows_groups(summary).select("shows", "cum_shows")
    # Distinct show counts are fewer than sqrt(2 * total shows): a proven bound, so the running
    # totals are broadcast and the many keys sharing a small count never meet in one task.
    return summary.join(F.broadcast(groups), on="shows").select(key, "shows", "clicks", "cum_shows")


def half_share_head(summary: DataFrame, share: float = 0.5, key: str = "ua") -> DataFrame:
    """The heaviest keys whose running total is at most ``floor(share * total)``.

    Tied keys enter or leave together, so the tie group that crosses the cut is left out. Each
    row carries ``covered_shows`` (the largest kept running total) and ``total_shows``. When the
    heaviest group alone exceeds the cut there are no rows.
    """
    if not 0.0 <= share <= 1.0:
        raise ValueError("share must lie in [0, 1]")
    groups = _shows_groups(summary)
    cut = F.floor(F.lit(share).cast("decimal(20,18)") * F.col("total_shows")).cast("bigint")
    kept = groups.where(F.col("cum_shows") <= cut).withColumn(
        "covered_shows", F.max("cum_shows").over(Window.partitionBy())
    )
    return summary.join(F.broadcast(kept), on="shows").select(
        key, "shows", "clicks", "cum_shows", "covered_shows", "total_shows"
    )


def platform_click_report(impressions: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Agents, shows, clicks and CTR per device platform and UTC day, with subtotals and a grand total.

    The platform is what follows the agent's first '(' up to ';' or ')'; 'unknown' without one.
    Null day means all days, and null platform all platforms. Copies of an impression count once.
    """
    once = exclude_keys(impressions.dropDuplicates(["imp_id"]), blocklist)
    named = F.trim(F.regexp_extract(F.coalesce("ua", F.lit("")), r"^[^(]*\(([^;)]*)", 1))
    platform = F.when(named == "", "unknown").otherwise(named)
    rows = once.select(platform.alias("platform"), utc_date("shown_at").alias("day"), "ua", lenient_number("is_click").alias("click"))
    # Counted per agent first, so that distinct agents cost one row each at every level.
    per_agent = rows.groupBy("platform", "day", "ua").agg(F.count(F.lit(1)).alias("shows"), F.sum("click").alias("clicks"))
    report = per_agent.rollup("platform", "day").agg(
        F.count_distinct("ua").alias("agents"),
        F.coalesce(F.sum("shows"), F.lit(0)).alias("shows"),
        F.coalesce(F.sum("clicks"), F.lit(0.0)).alias("clicks"),
    )
    return report.withColumn("ctr", F.try_divide(F.col("clicks"), F.col("shows")))


def agent_sessions(
    impressions: DataFrame, key: str = "ua", ts: str = "shown_at", flag: str = "is_click", gap_minutes: int = 30,
    copies_by: str | None = None,
) -> DataFrame:
    """Runs of impressions of one agent with at most ``gap_minutes`` between two: start, end, shows and clicks.

    Impressions within one slot as long as the gap are always of one session. They are summed up per
    slot first, so only slots have to be put in order. A busy agent has as many of them as the log has
    half hours, however many impressions it makes. Null is an agent of its own.

    With ``copies_by``, the id that redelivered copies of an impression share, they count once. Copies
    are equal in agent and time too, so they are dropped where their slot is summed up. For that, the
    impressions of one agent in one slot meet in one task.
    """
    width = gap_minutes * 60 * 1_000_000
    rows = impressions.withColumn("slot", F.floor(F.unix_micros(ts) / width))
    totals = {"first": F.min(ts), "last": F.max(ts), "shows": F.count(F.lit(1)), "clicks": F.sum(lenient_number(flag))}
    if copies_by:
        once = rows.repartition(key, "slot").dropDuplicates(["slot", key, copies_by])
        # Rows are in this order by now, so no task holds a table of all its slots to sum them up.
        same = Window.partitionBy("slot", key).orderBy(copies_by)
        whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        slots = once.select(key, "slot", *[total.over(whole).alias(name) for name, total in totals.items()], F.row_number().over(same).alias("nth"))
        slots = slots.where("nth = 1").drop("nth")
    else:
        slots = rows.groupBy(key, "slot").agg(*[total.alias(name) for name, total in totals.items()])
    in_order = Window.partitionBy(key).orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = slots.withColumn("begins", F.when(idle <= width, 0).otherwise(1)).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy(key, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("shows").alias("shows"), F.coalesce(F.sum("clicks"), F.lit(0.0)).alias("clicks"),
    ).drop("session")
