"""Battle scoring: weapon-rank gap, battle time and map points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bonus for a battle fought across two different maps.
MAP_BONUS = 3


def weapon_points(winner_rank: Column, loser_rank: Column) -> Column:
    """Signed rank gap d: over 6 gives 3, over 3 gives 2, otherwise 1."""
    d = winner_rank - loser_rank
    return F.when(d > 6, 3).when(d > 3, 2).when(d.isNotNull(), 1)


def time_points(battle_time: Column) -> Column:
    """10-20 s gives 4, 21-30 gives 3, 31-40 gives 2, over 40 gives 1.

    Under 10 s (and NULL) has no score, so the battle is unscored.
    """
    t = battle_time
    return (F.when(t.between(10, 20), 4)
             .when(t.between(21, 30), 3)
             .when(t.between(31, 40), 2)
             .when(t > 40, 1))


def map_points(winner_map: Column, loser_map: Column, bonus: int = MAP_BONUS) -> Column:
    """The bonus when the maps differ as exact text (NULL equals NULL)."""
    return F.when(winner_map.eqNullSafe(loser_map), 0).otherwise(bonus)


def battle_points(winner_rank="winner_weapon_rank", loser_rank="loser_weapon_rank",
                  battle_time="battle_time", winner_map="winner_map",
                  loser_map="loser_map") -> Column:
    """Score 2-10, or NULL when the battle cannot be scored."""
    w = weapon_points(F.col(winner_rank), F.col(loser_rank))
    t = time_points(F.col(battle_time))
    m = map_points(F.col(winner_map), F.col(loser_map))
    return (w + t + m).cast("int")
