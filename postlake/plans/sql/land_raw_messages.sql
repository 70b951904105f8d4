-- Every message under its UTC received date, line breaks turned into spaces.
SELECT CAST(timezone('UTC', received_at) AS DATE) AS ingest_date, regexp_replace(value, '[\r\n]', ' ', 'g') AS value
FROM feed_messages
