"""Game battle jobs over the typed battles table.

A battle scores 2 to 10 points from the weapon-rank gap, its duration and
whether it crossed maps; battles shorter than 10 s (or with missing ranks or
time) are unscored. Wins are counted per player and per team in 100-second
windows of publish time, as final counts or as running panes every 60 wins or
30 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import battle_points
from ..functions.timecols import seconds_between, utc_day
from ..operators import panes as P
from ..operators.ranking import top_k
from ..operators.sessions import session_aggregate
from ..operators.windows import windowed_aggregate
from ..sources.sinks import KeyedTable
from ..session import new_run_dir
from ..sources.tables import game_battles

# Window and trigger settings of the game jobs.
WINS_WINDOW_S = 100
WINS_PANE_COUNT = 60
WINS_PANE_DELAY_S = 30
SESSION_GAP_S = 30
LEADERBOARD_SIZE = 10
BIG_RANK_GAP = 6
SCORE_KEY = ["game_id", "winner_id", "winner_name", "winner_team_id", "winner_team_name", "winner_weapon"]
PLAYER_SCOPE, TEAM_SCOPE = "Player", "Team"


# ---- building blocks over DataFrames ---------------------------------------

def scored(battles: DataFrame) -> DataFrame:
    """Battles with their ``points`` (NULL when unscored)."""
    return battles.withColumn("points", battle_points())


def wins(battles: DataFrame) -> DataFrame:
    """Each battle as one win of its winning player and one of its winning team.

    Columns: ``seq, publish_ts, scope, id, name``.
    """
    pairs = F.array(
        F.struct(F.lit(PLAYER_SCOPE).alias("scope"), F.col("winner_id").alias("id"),
                 F.col("winner_name").alias("name")),
        F.struct(F.lit(TEAM_SCOPE).alias("scope"), F.col("winner_team_id").alias("id"),
                 F.col("winner_team_name").alias("name")))
    return (battles.select("seq", "publish_ts", F.inline(pairs)))


def appearances(battles: DataFrame) -> DataFrame:
    """Each battle as an appearance of the winner and one of the loser."""
    pairs = F.array(
        F.struct(F.col("winner_id").alias("player_id"), F.col("winner_team_id").alias("team_id")),
        F.struct(F.col("loser_id").alias("player_id"), F.col("loser_team_id").alias("team_id")))
    return battles.select("seq", "publish_ts", F.inline(pairs))


def scored_sessions(battles: DataFrame, keys: list[str], gap_s: float = SESSION_GAP_S) -> DataFrame:
    """Mean points per key over activity sessions of scored battles.

    Unscored battles are removed first, so they never extend a session.
    """
    s = scored(battles).where(F.col("points").isNotNull())
    out = session_aggregate(s, keys, "publish_ts", gap_s,
                            [("n_battles", "count", None), ("__pts", "sum", "points")])
    return out.select(*keys, "window_start", "window_end", F.col("n_battles").cast("long"),
                      (F.col("__pts") / F.col("n_battles")).cast("double").alias("mean_points"))


def running_win_panes(battles: DataFrame, clock=None) -> DataFrame:
    """Accumulating win panes per scope, id, name and 100 s window.

    A pane closes at its 60th win or 30 s after its first win; each pane
    carries the window's wins so far and the time it was emitted.
    """
    w = wins(battles).withColumn("__one", F.lit(1))
    panes = P.count_or_delay(w, ["scope", "id", "name"], "publish_ts", "seq", "__one",
                             WINS_WINDOW_S, WINS_PANE_COUNT, WINS_PANE_DELAY_S,
                             accumulate=True, value_out="wins")
    stamp = clock if clock is not None else F.current_timestamp()
    return panes.select("scope", "id", "name", "window_start", "window_end", "pane_index", "timing",
                        F.col("n_rows").cast("long").alias("wins"), stamp.alias("emitted_at"))


# ---- jobs -------------------------------------------------------------------

def battle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every battle; NULL when it cannot be scored."""
    return scored(game_battles(spark, data_dir)).select("seq", "publish_ts", "game_id", "winner_id", "points")


def points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many battles of each game got each score, unscored ones under NULL."""
    return (scored(game_battles(spark, data_dir))
            .groupBy("game_id", "points").agg(F.count(F.lit(1)).alias("n_battles")))


def session_mean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per game, winner, team and weapon over 30-second sessions."""
    return scored_sessions(game_battles(spark, data_dir), SCORE_KEY)


def team_mean_points_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per winning team over 30-second sessions of its wins."""
    return scored_sessions(game_battles(spark, data_dir), ["winner_team_id"])


def player_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: 30-second sessions played (wins and losses), appearances, longest session."""
    a = appearances(game_battles(spark, data_dir))
    s = session_aggregate(a, ["player_id"], "publish_ts", SESSION_GAP_S,
                          [("n", "count", None)], last_col="__last")
    return (s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("n").cast("long").alias("n_battles"),
        F.max(seconds_between("__last", "window_start")).alias("longest_session_s")))


def wins_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final wins per player and per team in 100-second windows."""
    w = wins(game_battles(spark, data_dir))
    return windowed_aggregate(w, ["scope", "id", "name"], "publish_ts", WINS_WINDOW_S,
                              [F.count(F.lit(1)).alias("wins")])


def player_team_running_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running wins per player and team, a pane every 60 wins or 30 s, stamped on emission."""
    return running_win_panes(game_battles(spark, data_dir))


def merge_running_wins(spark: SparkSession, panes: DataFrame, folder: str) -> KeyedTable:
    """Upsert panes into the keyed latest-count table in ``folder``."""
    table = KeyedTable(spark, folder, ["scope", "id", "name", "window_start"], "last_pane_index")
    table.merge(panes.select("scope", "id", "name", "window_start", "window_end",
                             F.col("pane_index").alias("last_pane_index"), "wins"))
    return table


def running_wins_latest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The latest running win count per player or team and window, kept by upsert."""
    panes = running_win_panes(game_battles(spark, data_dir))
    table = merge_running_wins(spark, panes, run_dir or new_run_dir(spark, "running_wins_latest"))
    return table.read()


def player_points_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten winners by total points in each 100-second window."""
    s = scored(game_battles(spark, data_dir)).where(F.col("points").isNotNull())
    totals = windowed_aggregate(s, ["winner_id"], "publish_ts", WINS_WINDOW_S,
                                [F.sum("points").cast("long").alias("total_points"),
                                 F.count(F.lit(1)).alias("n_wins")])
    ranked = top_k(totals, ["window_start"], [F.col("total_points").desc(), F.col("winner_id").asc()],
                   LEADERBOARD_SIZE)
    return ranked.select("window_start", "window_end", "rank", "winner_id", "total_points", "n_wins")


def weapon_matchup_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily battles per winner and loser weapon, and how many a large rank gap decided."""
    b = game_battles(spark, data_dir)
    big = (F.col("winner_weapon_rank") - F.col("loser_weapon_rank")) > BIG_RANK_GAP
    return (b.groupBy(utc_day("publish_ts").alias("day"), "winner_weapon", "loser_weapon")
             .agg(F.count(F.lit(1)).alias("n_battles"),
                  F.count(F.when(big, 1)).alias("n_big_gap")))


def battle_time_quantiles_approx(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Per game: battles with a time, and approximate median and 95th percentile time.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank
    error 1/accuracy), so the aggregation is partial and final like a sum.
    """
    b = game_battles(spark, data_dir).where(F.col("battle_time").isNotNull())
    q = F.percentile_approx("battle_time", [0.5, 0.95], accuracy)
    return (b.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_battles"), q.alias("__q"))
             .select("game_id", "n_battles", F.col("__q")[0].alias("bt_p50"), F.col("__q")[1].alias("bt_p95")))


def distinct_players_team_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and day: appearances, and approximately how many players fought for it.

    Repeated battle rows (same ``seq``) count once. The distinct count is a
    HyperLogLog sketch with 2^14 registers, exact for small groups.
    """
    b = game_battles(spark, data_dir).dropDuplicates(["seq"])
    a = appearances(b)
    return (a.groupBy("team_id", utc_day("publish_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_appearances"),
                  F.hll_sketch_estimate(F.hll_sketch_agg("player_id", 14)).alias("n_players")))
