SELECT id, brand, seats, offset_no FROM last_changes WHERE entity = 'Aircraft' AND id > 51
