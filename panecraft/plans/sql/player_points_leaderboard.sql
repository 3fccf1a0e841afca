-- Top ten winners by total points per 100-second window.
WITH s AS (SELECT winner_id, epoch_us(publish_ts) // 100000000 AS wi, CAST(CASE WHEN winner_weapon_rank IS NULL OR loser_weapon_rank IS NULL OR battle_time IS NULL OR battle_time < 10 THEN NULL ELSE
    (CASE WHEN winner_weapon_rank - loser_weapon_rank > 6 THEN 3 WHEN winner_weapon_rank - loser_weapon_rank > 3 THEN 2 ELSE 1 END)
  + (CASE WHEN battle_time <= 20 THEN 4 WHEN battle_time <= 30 THEN 3 WHEN battle_time <= 40 THEN 2 ELSE 1 END)
  + (CASE WHEN winner_map IS NOT DISTINCT FROM loser_map THEN 0 ELSE 3 END) END AS INTEGER) AS points FROM game_battles),
t AS (SELECT wi, winner_id, CAST(sum(points) AS BIGINT) AS total_points, count(*) AS n_wins
      FROM s WHERE points IS NOT NULL GROUP BY wi, winner_id),
r AS (SELECT *, row_number() OVER (PARTITION BY wi ORDER BY total_points DESC, winner_id ASC) AS rk FROM t)
SELECT make_timestamp(wi * 100000000) AS window_start, make_timestamp((wi + 1) * 100000000) AS window_end,
       CAST(rk AS INTEGER) AS rank, winner_id, total_points, n_wins
FROM r WHERE rk <= 10
