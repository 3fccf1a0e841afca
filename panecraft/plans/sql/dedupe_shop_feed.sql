-- One row per sales message id.
SELECT DISTINCT msg_id, publish_ts, seq, value FROM shop_feed
