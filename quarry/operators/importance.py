"""Which features a fitted classifier relies on, measured by shuffling their values."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.features import auc_from_counts
from quarry.operators.models import scored

#: Values are shuffled within random groups of about this many rows, so no task sorts the whole table.
ROWS_PER_GROUP = 10_000


def permutation_importance(model, rows: DataFrame, key: str = "sample_id", repeats: int = 5, seed: int = 42) -> DataFrame:
    """``position`` and ``importance`` of every feature that ``model`` uses; all others have none.

    ``rows`` holds the key, ``features`` as an array and a 0/1 ``label``, and should be rows that the
    model has not seen. The importance is the ROC area on them minus the mean area over ``repeats``
    scorings with this feature's values shuffled. It counts interactions too and may be negative. In
    each repeat a row takes the value of the next one in a random order, the last that of the first.
    """
    used = [i for i, gain in enumerate(model.featureImportances.toArray()) if gain > 0]
    groups = -(-rows.count() // ROWS_PER_GROUP) or 1
    copies = rows.select(key, "features", "label", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    copies = copies.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "repeat", key), F.lit(groups)))
    order = Window.partitionBy("repeat", "group").orderBy(F.xxhash64(F.lit(seed + 1), "repeat", key), key, "features")
    giver = F.coalesce(F.lead("features").over(order), F.first("features").over(order))
    shuffled = copies.withColumn("giver", giver).withColumn("position", F.explode(F.array(*map(F.lit, used)).cast("array<int>")))
    at = F.col("position")
    changed = F.concat(
        F.slice("features", F.lit(1), at), F.array(F.get("giver", at)), F.slice("features", at + 2, F.size("features"))
    )
    unchanged = rows.select(F.lit(-1).alias("position"), F.lit(0).alias("repeat"), "features", "label")
    variants = unchanged.unionByName(shuffled.select("position", "repeat", changed.alias("features"), "label"))
    scores = scored(model, variants.withColumn("features", array_to_vector("features")))
    counts = scores.groupBy("position", "repeat", "probability").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    areas = auc_from_counts(counts, ["position", "repeat"], "probability").groupBy("position").agg(F.avg("auc").alias("auc"))
    whole = areas.where("position = -1").select(F.col("auc").alias("whole"))  # one row
    return areas.where("position >= 0").join(F.broadcast(whole)).select("position", (F.col("whole") - F.col("auc")).alias("importance"))
