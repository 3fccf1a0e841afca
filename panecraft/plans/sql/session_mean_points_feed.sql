-- Mean score per game, winner, team and weapon over 30 s sessions, from the battle feed.
WITH m AS (SELECT msg_id, seq, publish_ts, value, regexp_replace(try(decode(value)), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line FROM game_feed),
p AS (SELECT *, string_split(line, ',') AS f FROM m),
q AS (SELECT msg_id, seq, publish_ts, value, line, f[1] AS game_id, f[2] AS winner_id, f[3] AS winner_name, f[4] AS winner_team_id, f[5] AS winner_team_name, f[6] AS winner_weapon, CASE WHEN coalesce(regexp_full_match(f[7], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[7], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) THEN TRY_CAST(regexp_replace(f[7], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS winner_weapon_rank, f[8] AS winner_map, f[9] AS loser_id, f[10] AS loser_name, f[11] AS loser_team_id, f[12] AS loser_team_name, f[13] AS loser_weapon, CASE WHEN coalesce(regexp_full_match(f[14], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[14], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) THEN TRY_CAST(regexp_replace(f[14], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS loser_weapon_rank, f[15] AS loser_map, CASE WHEN coalesce(regexp_full_match(f[16], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) THEN TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS battle_time, CASE WHEN line IS NULL THEN 'bad_utf8' WHEN len(f) < 16 THEN 'field_count' WHEN NOT (coalesce(regexp_full_match(f[7], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[7], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(f[14], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[14], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(f[16], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false)) THEN 'not_integer' WHEN CASE WHEN coalesce(regexp_full_match(f[16], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) THEN TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END < 10 THEN 'battle_time_under_10' END AS reason FROM p),
game_battles AS (SELECT seq, publish_ts, game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon, winner_weapon_rank, winner_map, loser_id, loser_name, loser_team_id, loser_team_name, loser_weapon, loser_weapon_rank, loser_map, battle_time FROM q WHERE reason IS NULL)
SELECT game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon, window_start, window_end, mean_points
FROM (WITH s AS (SELECT *, epoch_us(publish_ts) AS us, CAST(CASE WHEN winner_weapon_rank IS NULL OR loser_weapon_rank IS NULL OR battle_time IS NULL OR battle_time < 10 THEN NULL ELSE
    (CASE WHEN winner_weapon_rank - loser_weapon_rank > 6 THEN 3 WHEN winner_weapon_rank - loser_weapon_rank > 3 THEN 2 ELSE 1 END)
  + (CASE WHEN battle_time <= 20 THEN 4 WHEN battle_time <= 30 THEN 3 WHEN battle_time <= 40 THEN 2 ELSE 1 END)
  + (CASE WHEN winner_map IS NOT DISTINCT FROM loser_map THEN 0 ELSE 3 END) END AS INTEGER) AS points FROM game_battles),
v AS (SELECT * FROM s WHERE points IS NOT NULL),
o AS (SELECT *, max(us) OVER (PARTITION BY game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pus FROM v),
f AS (SELECT *, sum(CASE WHEN pus IS NULL OR us - pus >= 30000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon ORDER BY us RANGE UNBOUNDED PRECEDING) AS sid FROM o)
SELECT game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon, make_timestamp(min(us)) AS window_start, make_timestamp(max(us) + 30000000) AS window_end,
       count(*) AS n_battles, CAST(avg(points) AS DOUBLE) AS mean_points
FROM f GROUP BY game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon, sid) s
