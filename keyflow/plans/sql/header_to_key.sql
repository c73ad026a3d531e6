-- The value of the last header named driver (exact case) as the key.
SELECT seq, list_filter(headers, lambda h: h.key = 'driver')[-1].value AS key, body FROM queue_messages
