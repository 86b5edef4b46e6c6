SELECT * EXCLUDE (name, brand, seats) FROM cdc_row_images WHERE entity IN ('Client', 'Flight', 'Booking')
