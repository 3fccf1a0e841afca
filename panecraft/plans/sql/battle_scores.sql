-- Score of every battle; NULL when unscored.
SELECT seq, publish_ts, game_id, winner_id, CAST(CASE WHEN winner_weapon_rank IS NULL OR loser_weapon_rank IS NULL OR battle_time IS NULL OR battle_time < 10 THEN NULL ELSE
    (CASE WHEN winner_weapon_rank - loser_weapon_rank > 6 THEN 3 WHEN winner_weapon_rank - loser_weapon_rank > 3 THEN 2 ELSE 1 END)
  + (CASE WHEN battle_time <= 20 THEN 4 WHEN battle_time <= 30 THEN 3 WHEN battle_time <= 40 THEN 2 ELSE 1 END)
  + (CASE WHEN winner_map IS NOT DISTINCT FROM loser_map THEN 0 ELSE 3 END) END AS INTEGER) AS points FROM game_battles
