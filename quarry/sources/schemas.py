"""Declared schemas of the raw input tables.

Reading with a declared schema skips inference, fails fast when a file drifts, and lets the scan
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import types as T

AD_IMPRESSIONS = T.StructType(
    [
        T.StructField("imp_id", T.LongType()),
        T.StructField("ua", T.StringType()),
        T.StructField("is_click", T.StringType()),
        T.StructField("shown_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

UA_BLOCKLIST = T.StructType([T.StructField("ua", T.StringType())])

# One raw line per row; used for the article dump and the posting lines.
LINES = T.StructType([T.StructField("line", T.StringType())])

PASSENGERS_TRAIN = T.StructType(
    [
        T.StructField("PassengerId", T.LongType()),
        T.StructField("Survived", T.IntegerType()),
        T.StructField("Pclass", T.IntegerType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.DoubleType()),
        T.StructField("SibSp", T.IntegerType()),
        T.StructField("Parch", T.IntegerType()),
        T.StructField("Ticket", T.StringType()),
        T.StructField("Fare", T.DoubleType()),
        T.StructField("Cabin", T.StringType()),
        T.StructField("Embarked", T.StringType()),
    ]
)

PASSENGERS_SCORE = T.StructType([f for f in PASSENGERS_TRAIN.fields if f.name != "Survived"])

# Typed postings produced by the line parser.
POSTINGS = T.StructType(
    [
        T.StructField("posting_type", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("accepted_answer", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("tags", T.StringType()),
    ]
)

# The respondent summary record of the time-use survey.
TIME_USE_ROW = T.StructType(
    [
        T.StructField("working", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("primaryNeeds", T.DoubleType()),
        T.StructField("work", T.DoubleType()),
        T.StructField("other", T.DoubleType()),
    ]
)


def labelled_features_schema(n_features: int = 120) -> T.StructType:
    """``sample_id``, ``f001`` .. ``fNNN`` as doubles, then ``label``."""
    fields = [T.StructField("sample_id", T.LongType())]
    fields += [T.StructField(f"f{i:03d}", T.DoubleType()) for i in range(1, n_features + 1)]
    fields.append(T.StructField("label", T.DoubleType()))
    return T.StructType(fields)


# Tables whose columns are fixed. The time-use survey is read with the types stored in the file,
# because its activity columns vary between survey years.
DECLARED = {
    "ad_impressions": AD_IMPRESSIONS,
    "ua_blocklist": UA_BLOCKLIST,
    "article_dump": LINES,
    "posting_lines": LINES,
    "passengers_train": PASSENGERS_TRAIN,
    "passengers_score": PASSENGERS_SCORE,
    "labelled_features": labelled_features_schema(),
}
