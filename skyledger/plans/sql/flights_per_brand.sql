SELECT brand, count(*) AS flights FROM flight JOIN aircraft a ON a.id = aircraft_id GROUP BY brand
