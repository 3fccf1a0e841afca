-- Latest running wins per player or team and window: the last pane holds the window's wins.
-- The pane count per window follows the 60-wins-or-30-s walk.
WITH RECURSIVE w AS (SELECT seq, epoch_us(publish_ts) AS us, 'Player' AS scope, winner_id AS id, winner_name AS name FROM game_battles
      UNION ALL SELECT seq, epoch_us(publish_ts), 'Team', winner_team_id, winner_team_name FROM game_battles),
x AS (SELECT *, us // 100000000 AS wi FROM w),
r AS (SELECT scope, id, name, wi, us, row_number() OVER (PARTITION BY scope, id, name, wi ORDER BY us, seq) AS rn FROM x),
walk AS (
  SELECT scope, id, name, wi, rn, 0 AS pane, us AS t0, 1 AS n FROM r WHERE rn = 1
  UNION ALL
  SELECT r.scope, r.id, r.name, r.wi, r.rn,
         CASE WHEN k.n = 60 OR r.us >= k.t0 + 30000000 THEN k.pane + 1 ELSE k.pane END,
         CASE WHEN k.n = 60 OR r.us >= k.t0 + 30000000 THEN r.us ELSE k.t0 END,
         CASE WHEN k.n = 60 OR r.us >= k.t0 + 30000000 THEN 1 ELSE k.n + 1 END
  FROM walk k JOIN r ON r.scope = k.scope AND r.id IS NOT DISTINCT FROM k.id AND r.name IS NOT DISTINCT FROM k.name
                     AND r.wi = k.wi AND r.rn = k.rn + 1)
SELECT scope, id, name, make_timestamp(wi * 100000000) AS window_start, make_timestamp((wi + 1) * 100000000) AS window_end,
       CAST(max(pane) AS INTEGER) AS last_pane_index, count(*) AS wins
FROM walk GROUP BY scope, id, name, wi
