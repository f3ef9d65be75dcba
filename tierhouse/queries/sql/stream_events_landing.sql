SELECT event.* FROM @routed_messages WHERE reason IS NULL
