SELECT address_id AS location_id, postcode, city, state, street FROM address
