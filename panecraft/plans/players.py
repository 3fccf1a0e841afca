"""What battles say about players: winning streaks, strength and who comes back.

All games count together, unscored battles included. Repeated rows of a battle
(same ``seq``) count once. For streaks and strength, battles of a player against
themselves don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import utc_day, whole_seconds
from ..operators.link_rank import link_rank
from ..sources.tables import game_battles

#: Battles of one player are ordered in slices of so many seconds.
STREAK_SLICE_S = 60


def real_battles(battles: DataFrame) -> DataFrame:
    """Battles between two different players."""
    return battles.where(F.col("winner_id") != F.col("loser_id"))


def win_streaks(battles: DataFrame, slice_s: int = STREAK_SLICE_S) -> DataFrame:
    """Longest and current run of wins of every player with a win.

    A run is named by the number of losses before it, so its wins can be added
    up in any order. That number is the losses in earlier time slices plus those
    earlier in the same slice. Only one short row for each slice is ever ordered
    for a whole player; the battles of a busy player are spread over tasks.
    """
    sides = F.inline(F.array(F.struct(F.col("winner_id").alias("player_id"), F.lit(0).alias("lost")),
                             F.struct(F.col("loser_id").alias("player_id"), F.lit(1).alias("lost"))))
    fought = (real_battles(battles).select("seq", "publish_ts", sides)
              .withColumn("slice", F.floor(whole_seconds("publish_ts") / slice_s))
              .repartition("player_id", "slice").dropDuplicates(["player_id", "slice", "seq"]))
    in_slice = Window.partitionBy("player_id", "slice").orderBy("publish_ts", "seq")
    won_at = F.when(F.col("lost") == 0, F.col("publish_ts"))
    parts = (fought.withColumn("run", F.sum("lost").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("player_id", "slice", "run")
             .agg(F.sum(1 - F.col("lost")).alias("wins"), F.min(won_at).alias("start"), F.max(won_at).alias("end")))
    earlier = Window.partitionBy("player_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (parts.groupBy("player_id", "slice").agg(F.max("run").alias("losses"))
              .select("player_id", "slice", F.coalesce(F.sum("losses").over(earlier), F.lit(0)).alias("before")))
    runs = (parts.join(slices, ["player_id", "slice"])
            .groupBy("player_id", (F.col("before") + F.col("run")).alias("run"))
            .agg(F.sum("wins").alias("wins"), F.min("start").alias("start"), F.max("end").alias("end")))
    longest = F.max_by(F.struct("wins", "start", "end"), F.struct(F.col("wins"), -F.col("run")))
    return (runs.groupBy("player_id").agg(longest.alias("best"), F.max_by("wins", "run").alias("current_streak"))
            .where("best.wins > 0")
            .select("player_id", F.col("best.wins").alias("longest_streak"), F.col("best.start").alias("streak_start"),
                    F.col("best.end").alias("streak_end"), "current_streak"))


def strength_ranks(battles: DataFrame) -> DataFrame:
    """Wins, losses and strength of every player.

    Strength is the PageRank of a graph where each battle is a link from its
    loser to its winner: beating a strong player counts more. It is within 0.1 %.
    """
    pairs = (real_battles(battles).select("seq", "winner_id", "loser_id").dropDuplicates(["seq"])
             .groupBy(F.col("loser_id").alias("source"), F.col("winner_id").alias("target"))
             .agg(F.count(F.lit(1)).alias("n")))
    sides = F.inline(F.array(
        F.struct(F.col("target").alias("player_id"), F.col("n").alias("won"), F.lit(0).cast("long").alias("lost")),
        F.struct(F.col("source").alias("player_id"), F.lit(0).cast("long").alias("won"), F.col("n").alias("lost"))))
    counts = pairs.select(sides).groupBy("player_id").agg(F.sum("won").alias("n_wins"), F.sum("lost").alias("n_losses"))
    ranks = link_rank(pairs).toDF("player_id", "strength")
    return counts.join(ranks, "player_id").select("player_id", "n_wins", "n_losses", "strength")


def retention(battles: DataFrame) -> DataFrame:
    """How many players of each first day were active again so many days later.

    A player is active on a UTC day with a won or lost battle. Only one short row
    for each player and active day is shuffled.
    """
    days = (battles.select(F.explode(F.array("winner_id", "loser_id")).alias("player_id"), utc_day("publish_ts").alias("day"))
            .distinct())
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("player_id")))
    active = (cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # Nobody is missing on the first day itself, so that day's count is the cohort's size.
    size = F.max("n_active").over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_after", size.alias("n_cohort"), "n_active",
                         (F.col("n_active") / size).alias("retention"))


def player_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current winning streak of every player with a win."""
    return win_streaks(game_battles(spark, data_dir))


def player_strength_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player rated by whom they beat."""
    return strength_ranks(game_battles(spark, data_dir))


def player_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of each first day who were active again on later days."""
    return retention(game_battles(spark, data_dir))
