SELECT vehicle_id, vehicle_type, plate, description FROM vehicle
