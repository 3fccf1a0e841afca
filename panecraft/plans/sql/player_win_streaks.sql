WITH battles AS (
    SELECT DISTINCT seq, publish_ts, winner_id, loser_id FROM game_battles WHERE winner_id <> loser_id
), fought AS (
    SELECT winner_id AS player_id, publish_ts, seq, 0 AS lost FROM battles
    UNION ALL SELECT loser_id, publish_ts, seq, 1 FROM battles
), numbered AS (
    SELECT *, sum(lost) OVER (PARTITION BY player_id ORDER BY publish_ts, seq) AS run FROM fought
), runs AS (
    SELECT player_id, run, count(*) FILTER (lost = 0) AS wins,
           min(publish_ts) FILTER (lost = 0) AS streak_start, max(publish_ts) FILTER (lost = 0) AS streak_end
    FROM numbered GROUP BY player_id, run
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY wins DESC, run) AS place,
           first_value(wins) OVER (PARTITION BY player_id ORDER BY run DESC) AS current_streak
    FROM runs
)
SELECT player_id, wins AS longest_streak, streak_start, streak_end, current_streak
FROM ranked WHERE place = 1 AND wins > 0
