WITH battles AS (
    -- Valid battle messages as typed rows.
    WITH m AS (SELECT msg_id, seq, publish_ts, value, regexp_replace(try(decode(value)), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line FROM game_feed),
    p AS (SELECT *, string_split(line, ',') AS f FROM m),
    q AS (SELECT msg_id, seq, publish_ts, value, line, f[1] AS game_id, f[2] AS winner_id, f[3] AS winner_name, f[4] AS winner_team_id, f[5] AS winner_team_name, f[6] AS winner_weapon, CASE WHEN coalesce(regexp_full_match(f[7], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[7], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) THEN TRY_CAST(regexp_replace(f[7], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS winner_weapon_rank, f[8] AS winner_map, f[9] AS loser_id, f[10] AS loser_name, f[11] AS loser_team_id, f[12] AS loser_team_name, f[13] AS loser_weapon, CASE WHEN coalesce(regexp_full_match(f[14], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[14], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) THEN TRY_CAST(regexp_replace(f[14], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS loser_weapon_rank, f[15] AS loser_map, CASE WHEN coalesce(regexp_full_match(f[16], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) THEN TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) END AS battle_time, CASE WHEN line IS NULL THEN 'bad_utf8' WHEN len(f) < 16 THEN 'field_count' WHEN NOT (coalesce(regexp_full_match(f[7], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[7], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(f[14], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[14], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false) AND coalesce(regexp_full_match(f[16], '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9]+[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') AND TRY_CAST(regexp_replace(f[16], '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL, false)) THEN 'not_integer' END AS reason FROM p)
    SELECT msg_id, seq, publish_ts, game_id, winner_id, winner_name, winner_team_id, winner_team_name, winner_weapon, winner_weapon_rank, winner_map, loser_id, loser_name, loser_team_id, loser_team_name, loser_weapon, loser_weapon_rank, loser_map, battle_time FROM q WHERE reason IS NULL
), seen AS (
    SELECT winner_id AS player_id, winner_name AS player_name, winner_team_id AS team_id, winner_team_name AS team_name,
           publish_ts, seq, msg_id, 1 AS won
    FROM battles
    UNION ALL
    SELECT loser_id, loser_name, loser_team_id, loser_team_name, publish_ts, seq, msg_id, 0 FROM battles
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY publish_ts DESC, seq DESC, msg_id DESC, won DESC) AS place,
           min(publish_ts) OVER (PARTITION BY player_id) AS first_seen
    FROM seen
), names AS (
    SELECT player_id, count(DISTINCT player_name) AS n_names FROM seen GROUP BY player_id
)
SELECT player_id, player_name, team_id, team_name, first_seen, publish_ts AS last_seen, n_names
FROM ranked JOIN names USING (player_id) WHERE place = 1
