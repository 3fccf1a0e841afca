-- Wins per player and per team in 100-second windows.
WITH w AS (SELECT seq, epoch_us(publish_ts) AS us, 'Player' AS scope, winner_id AS id, winner_name AS name FROM game_battles
      UNION ALL SELECT seq, epoch_us(publish_ts), 'Team', winner_team_id, winner_team_name FROM game_battles)
SELECT scope, id, name, make_timestamp(wi * 100000000) AS window_start, make_timestamp((wi + 1) * 100000000) AS window_end,
       count(*) AS wins
FROM (SELECT *, us // 100000000 AS wi FROM w) GROUP BY scope, id, name, wi
