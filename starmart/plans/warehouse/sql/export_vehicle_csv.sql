SELECT vehicle_id,
       array_to_string([
           CASE WHEN field IS NULL THEN ''
                WHEN field = '' OR regexp_matches(field, '[,"\r\n]')
                    THEN '"' || replace(field, '"', '""') || '"'
                ELSE field
           END
           FOR field IN [vehicle_id::VARCHAR, vehicle_type, plate, description]
       ], ',') AS csv_record,
       description
FROM vehicle
