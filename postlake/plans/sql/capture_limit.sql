-- The first 100 feed messages in seq order.
SELECT seq, value FROM feed_messages ORDER BY seq LIMIT 100
