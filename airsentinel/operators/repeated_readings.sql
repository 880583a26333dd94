-- Groups of readings equal in all 24 source fields.
SELECT min(seq) AS first_seq, concat_ws('-', coalesce(state_code, 'null'), coalesce(county_code, 'null'), coalesce(site_num, 'null'), coalesce(parameter_code, 'null'), coalesce(poc, 'null')) AS device_id, count(*) AS copies
FROM readings
GROUP BY state_code, county_code, site_num, parameter_code, poc, latitude, longitude, datum,
         parameter_name, date_local, time_local, date_gmt, time_gmt, sample_measurement,
         units_of_measure, mdl, uncertainty, qualifier, method_type, method_code, method_name,
         state_name, county_name, date_of_last_change
HAVING count(*) >= 2
