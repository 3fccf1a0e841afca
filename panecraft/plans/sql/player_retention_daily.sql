WITH active AS (
    SELECT winner_id AS player_id, CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM game_battles
    UNION SELECT loser_id, CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) FROM game_battles
), cohorts AS (
    SELECT player_id, min(day) AS cohort_day FROM active GROUP BY player_id
), sizes AS (
    SELECT cohort_day, count(*) AS n_cohort FROM cohorts GROUP BY cohort_day
)
SELECT cohort_day, date_diff('day', cohort_day, day) AS days_after, n_cohort, count(*) AS n_active,
       count(*) / n_cohort AS retention
FROM active JOIN cohorts USING (player_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, days_after, n_cohort
