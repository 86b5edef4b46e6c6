SELECT id, email FROM list_clients
