SELECT value FROM decoded_messages WHERE topic = 'machine-status'
