-- Battle messages as stripped text lines; NULL for invalid UTF-8.
WITH m AS (SELECT msg_id, seq, publish_ts, value, regexp_replace(try(decode(value)), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line FROM game_feed)
SELECT msg_id, seq, publish_ts, line FROM m
