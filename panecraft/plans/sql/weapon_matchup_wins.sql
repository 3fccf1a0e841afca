-- Daily battles per weapon pairing and those decided by a rank gap over 6.
SELECT CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day, winner_weapon, loser_weapon, count(*) AS n_battles,
       count(*) FILTER (WHERE winner_weapon_rank - loser_weapon_rank > 6) AS n_big_gap
FROM game_battles GROUP BY 1, 2, 3
