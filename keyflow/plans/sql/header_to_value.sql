-- The value of the last header named message_id as the value.
SELECT seq, list_filter(headers, lambda h: h.key = 'message_id')[-1].value AS value FROM queue_messages
