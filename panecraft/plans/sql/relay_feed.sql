-- Every sales message, unchanged.
SELECT msg_id, publish_ts, seq, value FROM shop_feed
