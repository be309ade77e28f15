SELECT passenger_id, name, tax_id FROM passenger
