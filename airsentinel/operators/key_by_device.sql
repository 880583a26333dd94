-- Device key of every reading.
SELECT seq, concat_ws('-', coalesce(state_code, 'null'), coalesce(county_code, 'null'), coalesce(site_num, 'null'), coalesce(parameter_code, 'null'), coalesce(poc, 'null')) AS device_id FROM readings
