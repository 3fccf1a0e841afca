-- Mean score per game, winner, team and weapon over 30-second sessions of scored battles.
WITH s AS (SELECT *, epoch_us(publish_ts) AS us, CAST(CASE WHEN winner_weapon_rank IS NULL OR loser_weapon_rank IS NULL OR battle_time IS NULL OR battle_time < 10 THEN NULL ELSE
    (CASE WHEN winner_weapon_rank - loser_weapon_rank > 6 THEN 3 WHEN winner_weapon_rank - loser_weapon_rank > 3 THEN 2 ELSE 1 END)
  + (CASE WHEN battle_time <= 20 THEN 4 WHEN battle_time <= 30 THEN 3 WHEN battle_time <= 40 THEN 2 ELSE 1 END)
  + (CASE WHEN winner_map IS NOT DISTINCT FROM loser_map THEN 0 ELSE 3 END) END AS INTEGER) AS points FROM game_battles),
v AS (SELECT * FROM s WHERE points IS NOT NULL),
o AS (SELECT *, max(us) OVER (PARTITION BY game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pus FROM v),
f AS (SELECT *, sum(CASE WHEN pus IS NULL OR us - pus >= 30000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon ORDER BY us RANGE UNBOUNDED PRECEDING) AS sid FROM o)
SELECT game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 30000000) AS window_end,
       count(*) AS n_battles, CAST(avg(points) AS DOUBLE) AS mean_points
FROM f GROUP BY game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon, sid
