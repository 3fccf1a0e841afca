-- One row per battle message id.
SELECT DISTINCT msg_id, publish_ts, seq, value FROM game_feed
