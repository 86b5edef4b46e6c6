SELECT * FROM booking ANTI JOIN (FROM command_queue WHERE command = 'delete_booking') USING (flight_id, client_id)
