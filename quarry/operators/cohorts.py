"""Time-use survey cohorts: demographic labels, activity hours by column prefix, grouped means.

The survey is one wide row per respondent with a minutes column per activity. Activity columns
are assigned to groups from their names while the plan is built, so the work is a single
projection and one small aggregation; only the columns a group uses are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import balanced_sum
from quarry.sources.schemas import TIME_USE_ROW

# Identifier and demographic columns of the survey; every other column is activity minutes.
RESPONDENT_COLUMNS = ["tucaseid", "tuyear", "tudiaryday", "telfs", "tesex", "teage"]

# Activity groups by column-name prefix, tried in this order; the first matching rule wins.
ACTIVITY_RULES = [
    ("work", ["t05", "t1805"]),
    ("primaryNeeds", ["t01", "t03", "t11", "t1801", "t1803"]),
    ("other", ["t0", "t1"]),
]

# Output order of the hour columns.
HOUR_COLUMNS = ["primaryNeeds", "work", "other"]
GROUP_KEYS = ["working", "sex", "age"]


def classify_columns(
    columns: Iterable[str],
    rules: Sequence[tuple[str, Sequence[str]]] = ACTIVITY_RULES,
    respondent_columns: Sequence[str] = RESPONDENT_COLUMNS,
) -> dict[str, list[str]]:
    """Assign activity columns to groups by the first rule whose prefix starts the name.

    Columns matching no rule (such as ``t50...``) join no group. A group that ends up without
    columns is an error, since its hours could not be computed.
    """
    groups: dict[str, list[str]] = {name: [] for name, _ in rules}
    for c in columns:
        if c in respondent_columns:
            continue
        for name, prefixes in rules:
            if any(c.startswith(p) for p in prefixes):
                groups[name].append(c)
                break
    empty = [name for name, cols in groups.items() if not cols]
    if empty:
        raise ValueError(f"activity group(s) {', '.join(empty)} match no column")
    return groups


def working_label(telfs: str = "telfs") -> Column:
    """'working' for labour status 1 or 2, otherwise (null too) 'not working'."""
    return F.when(F.col(telfs).isin(1, 2), "working").otherwise("not working")


def sex_label(tesex: str = "tesex") -> Column:
    """'male' for code 1, otherwise (null too) 'female'."""
    return F.when(F.col(tesex) == 1, "male").otherwise("female")


def age_label(teage: str = "teage") -> Column:
    """'young' for 15 to 22, 'active' for 23 to 55, otherwise (null and under 15 too) 'elder'."""
    age = F.col(teage)
    return F.when(age.between(15, 22), "young").when(age.between(23, 55), "active").otherwise("elder")


def demographic_buckets(survey: DataFrame) -> DataFrame:
    """One row per respondent row: id and the three demographic labels."""
    return survey.select(
        "tucaseid",
        working_label().alias("working"),
        sex_label().alias("sex"),
        age_label().alias("age"),
    )


def hour_columns(columns: Iterable[str], rules=ACTIVITY_RULES) -> list[Column]:
    """Hours per group: the group's minutes summed per row (null if any is null) divided by 60."""
    groups = classify_columns(columns, rules)
    return [(balanced_sum(groups[name]) / F.lit(60.0)).alias(name) for name in HOUR_COLUMNS]


def activity_group_hours(survey: DataFrame) -> DataFrame:
    """One row per respondent row: id and hours of primary needs, work and other activities."""
    return survey.select("tucaseid", *hour_columns(survey.columns))


def time_use_summary(survey: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Labour-force respondents (``telfs <= 4``) with ``keys``, demographic labels and group hours."""
    return survey.where(F.col("telfs") <= 4).select(
        *keys,
        working_label().alias("working"),
        sex_label().alias("sex"),
        age_label().alias("age"),
        *hour_columns(survey.columns),
    )


def typed_summary(summary: DataFrame) -> DataFrame:
    """Conform a summary to the declared respondent record by field name (extra fields dropped).

    Every field of the record must be present; a missing one is an error rather than a column
    of nulls. All fields are nullable, as the record declares them.
    """
    missing = [f for f in TIME_USE_ROW.fieldNames() if f not in summary.columns]
    if missing:
        raise ValueError(f"summary lacks field(s) {', '.join(missing)}")
    # A union with no rows of the declared type takes over its nullable fields.
    return summary.sparkSession.createDataFrame([], TIME_USE_ROW).union(summary.to(TIME_USE_ROW))


def _grouped_means(summary: DataFrame) -> DataFrame:
    return summary.groupBy(*GROUP_KEYS).agg(*[F.round(F.avg(c), 1).alias(c) for c in HOUR_COLUMNS])


def time_use_grouped(summary: DataFrame) -> DataFrame:
    """Mean hours per group of (working, sex, age), rounded to one decimal, sorted by the key."""
    return _grouped_means(summary).orderBy(*GROUP_KEYS)


GROUPED_SQL = """
SELECT working, sex, age,
       ROUND(AVG(primaryNeeds), 1) AS primaryNeeds,
       ROUND(AVG(work), 1) AS work,
       ROUND(AVG(other), 1) AS other
FROM {view}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def time_use_grouped_sql(spark: SparkSession, summary: DataFrame, view: str = "time_use_summary") -> DataFrame:
    """The grouped means as a SQL query over ``summary`` registered as temporary view ``view``."""
    summary.createOrReplaceTempView(view)
    return spark.sql(GROUPED_SQL.format(view=view))


def time_use_grouped_typed(typed: DataFrame) -> DataFrame:
    """The grouped means over typed summary records, returned as the same record type."""
    return typed_summary(_grouped_means(typed_summary(typed))).orderBy(*GROUP_KEYS)


def time_use_by_diary_day(survey: DataFrame) -> DataFrame:
    """Mean hours per demographic group and diary weekday, rounded to one decimal.

    Minutes are whole numbers, so the means are rounded in exact integer arithmetic, halves up.
    """
    labels = (working_label().alias("working"), sex_label().alias("sex"), age_label().alias("age"))
    rows = survey.where(F.col("telfs") <= 4).select(*labels, "tudiaryday", *hour_columns(survey.columns))

    def mean(hours: str) -> Column:
        minutes, n = F.sum(F.round(F.col(hours) * 60).cast("bigint")), F.count(hours)
        # minutes / 60 / n in tenths, plus one half, is (minutes + 3n) / 6n
        return (F.floor((minutes + 3 * n) / (6 * n)) / 10.0).alias(hours)

    return rows.groupBy(*GROUP_KEYS, "tudiaryday").agg(*map(mean, HOUR_COLUMNS))


def activity_participation(survey: DataFrame) -> DataFrame:
    """Per activity column and sex: who did it on the diary day, and for how long.

    Copies of a respondent count once. Minutes that are null leave the respondent out of the
    activity. Rates and means over nobody are null.
    """
    activities = [c for c in survey.columns if c not in RESPONDENT_COLUMNS]
    people = survey.select("tucaseid", sex_label().alias("sex"), *activities).dropDuplicates(["tucaseid"])
    minutes = F.col("minutes")
    counts = people.drop("tucaseid").unpivot("sex", activities, "activity", "minutes").groupBy("activity", "sex").agg(
        F.count(minutes).alias("respondents"),
        F.count_if(minutes > 0).alias("participants"),
        F.avg(minutes).alias("mean_minutes"),
        F.avg(F.when(minutes > 0, minutes)).alias("mean_minutes_participants"),
    )
    rate = F.try_divide(F.col("participants").cast("double"), F.col("respondents"))
    shown = ["activity", "sex", "respondents", "participants", "participation"]
    return counts.withColumn("participation", rate).select(*shown, "mean_minutes", "mean_minutes_participants")


#: The groups that are compared: dimension, first group, second group.
COMPARISONS = [
    ("sex", "male", "female"),
    ("working", "working", "not working"),
    ("age", "young", "active"),
    ("age", "young", "elder"),
    ("age", "active", "elder"),
]


def time_use_differences(survey: DataFrame, comparisons=COMPARISONS) -> DataFrame:
    """Difference of the mean hours of two groups, with the t value for unequal variances.

    Copies of a respondent count once. Hours that are null count in no mean. Without two respondents
    in each group there is no standard error, and without one no t value.
    """
    once = time_use_summary(survey, ["tucaseid"]).dropDuplicates(["tucaseid"])
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("grp")) for d in ("sex", "working", "age")])
    hours = F.array(*[F.struct(F.lit(a).alias("activity"), F.col(a).alias("hours")) for a in HOUR_COLUMNS])
    long = once.select(F.explode(groups).alias("g"), hours.alias("all")).select("g.*", F.inline("all"))
    stats = long.groupBy("dimension", "grp", "activity").agg(
        F.count("hours").alias("n"), F.avg("hours").alias("mean"), F.var_samp("hours").alias("variance")
    )
    rows = [(*groups, activity) for groups in comparisons for activity in HOUR_COLUMNS]
    out = survey.sparkSession.createDataFrame(rows, "dimension string, group_a string, group_b string, activity string")
    for side in ("a", "b"):
        own = stats.select("dimension", F.col("grp").alias(f"group_{side}"), "activity", *[F.col(c).alias(f"{c}_{side}") for c in ("n", "mean", "variance")])
        out = out.join(own, ["dimension", f"group_{side}", "activity"], "left").fillna(0, [f"n_{side}"])
    error = F.when((F.col("n_a") > 1) & (F.col("n_b") > 1), F.sqrt(F.col("variance_a") / F.col("n_a") + F.col("variance_b") / F.col("n_b")))
    out = out.withColumn("difference", F.col("mean_a") - F.col("mean_b")).withColumn("std_error", error)
    return out.select(
        "dimension", "group_a", "group_b", "activity", "n_a", "n_b", "mean_a", "mean_b", "difference", "std_error",
        F.when(F.col("std_error") != 0, F.col("difference") / F.col("std_error")).alias("t_value"),
    )
