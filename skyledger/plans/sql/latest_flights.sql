SELECT * EXCLUDE (place, changed_at) FROM flight_schedule_history WHERE place = 1
