SELECT id, firstname, lastname, email FROM last_changes WHERE entity = 'Client' AND op <> 'd'
