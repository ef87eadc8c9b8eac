"""How likely an agent's next impression is clicked, from the clicks of the past."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.sizing import broadcast_if_small
from quarry.session import keep

#: Impressions that the rate of the wider group weighs against an agent's own.
PRIOR_SHOWS = 20.0


def agent_family(agent: str = "ua") -> Column:
    """The agent without its version numbers, which unseen agents share with known ones."""
    return F.regexp_replace(F.coalesce(agent, F.lit("")), r"[0-9][0-9._]*", "0")


@dataclass
class ClickRates:
    """Stored rates: ``overall``, one per family and one per agent."""

    overall: float
    families: DataFrame
    agents: DataFrame

    def predict(self, impressions: DataFrame, agent: str = "ua") -> DataFrame:
        """``impressions`` with ``probability``, strictly between 0 and 1.

        It depends on nothing but the agent. An unseen one gets the rate of its family, and one of an
        unseen family the overall rate.
        """
        agents = self.agents.select(F.col("agent").alias("_agent"), F.col("rate").alias("_own"))
        families = self.families.select(F.col("family").alias("_family"), F.col("rate").alias("_wide"))
        out = impressions.join(broadcast_if_small(agents), F.col(agent).eqNullSafe(F.col("_agent")), "left")
        out = out.join(broadcast_if_small(families), agent_family(agent) == F.col("_family"), "left")
        return out.select(*impressions.columns, F.coalesce("_own", "_wide", F.lit(self.overall)).alias("probability"))


def fit_click_rates(impressions: DataFrame, agent: str = "ua", click: str = "is_click") -> ClickRates:
    """Learn click rates from impressions with a 0/1 flag.

    An agent with few impressions says little about itself. So its rate is drawn towards that of
    its family, and that of a small family towards the overall rate.
    """
    counts = impressions.groupBy(F.col(agent).alias("agent")).agg(F.count(F.lit(1)).alias("shows"), F.sum(click).alias("clicks"))
    counts = keep(counts.withColumn("family", agent_family("agent")))
    total = counts.agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks")).first()
    overall = ((total["clicks"] or 0) + 0.5) / ((total["shows"] or 0) + 1.0)
    drawn = lambda towards: (F.col("clicks") + PRIOR_SHOWS * towards) / (F.col("shows") + PRIOR_SHOWS)
    families = counts.groupBy("family").agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"))
    families = keep(families.select("family", drawn(F.lit(overall)).alias("rate")))
    agents = counts.join(families.withColumnRenamed("rate", "wide"), "family").select("agent", drawn(F.col("wide")).alias("rate"))
    return ClickRates(overall, families, keep(agents))


def log_loss(scored: DataFrame, probability: str = "probability", click: str = "is_click") -> Column:
    """Mean log loss of the predictions, as an aggregate."""
    p = F.col(probability)
    return -F.avg(F.when(F.col(click) == 1, F.log(p)).otherwise(F.log(1 - p)))
