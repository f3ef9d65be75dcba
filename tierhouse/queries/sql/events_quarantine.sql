SELECT message_id, received_at, body, reason FROM @routed_messages WHERE reason IS NOT NULL
