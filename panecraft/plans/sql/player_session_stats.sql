-- Per player: 30-second sessions over wins and losses, appearances and the longest session.
WITH a AS (SELECT winner_id AS player_id, epoch_us(publish_ts) AS us FROM game_battles
           UNION ALL SELECT loser_id, epoch_us(publish_ts) FROM game_battles),
o AS (SELECT *, max(us) OVER (PARTITION BY player_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pus FROM a),
f AS (SELECT *, sum(CASE WHEN pus IS NULL OR us - pus >= 30000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY player_id ORDER BY us RANGE UNBOUNDED PRECEDING) AS sid FROM o),
s AS (SELECT player_id, sid, count(*) AS n, max(us) - min(us) AS span FROM f GROUP BY player_id, sid)
SELECT player_id, count(*) AS n_sessions, CAST(sum(n) AS BIGINT) AS n_battles,
       CAST(max(span) AS DOUBLE) / 1000000 AS longest_session_s
FROM s GROUP BY player_id
