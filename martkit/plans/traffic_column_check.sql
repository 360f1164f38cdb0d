-- NULL, over-wide and unconvertible values per raw column.
SELECT 'Count_point_id' AS column_name, COUNT(*) FILTER (WHERE Count_point_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Count_point_id IS NOT NULL AND NOT (regexp_full_match(Count_point_id, '-?[0-9]+') AND TRY_CAST(Count_point_id AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Direction_of_travel' AS column_name, COUNT(*) FILTER (WHERE Direction_of_travel IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Direction_of_travel) > 1) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Year' AS column_name, COUNT(*) FILTER (WHERE Year IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Year IS NOT NULL AND NOT (regexp_full_match(Year, '-?[0-9]+') AND TRY_CAST(Year AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Count_date' AS column_name, COUNT(*) FILTER (WHERE Count_date IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Count_date IS NOT NULL AND NOT (regexp_full_match(Count_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(Count_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'hour' AS column_name, COUNT(*) FILTER (WHERE hour IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE hour IS NOT NULL AND NOT (regexp_full_match(hour, '-?[0-9]+') AND TRY_CAST(hour AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Region_id' AS column_name, COUNT(*) FILTER (WHERE Region_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Region_id IS NOT NULL AND NOT (regexp_full_match(Region_id, '-?[0-9]+') AND TRY_CAST(Region_id AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Region_name' AS column_name, COUNT(*) FILTER (WHERE Region_name IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Region_name) > 40) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Region_ons_code' AS column_name, COUNT(*) FILTER (WHERE Region_ons_code IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Region_ons_code) > 9) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Local_authority_id' AS column_name, COUNT(*) FILTER (WHERE Local_authority_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Local_authority_id IS NOT NULL AND NOT (regexp_full_match(Local_authority_id, '-?[0-9]+') AND TRY_CAST(Local_authority_id AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Local_authority_name' AS column_name, COUNT(*) FILTER (WHERE Local_authority_name IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Local_authority_name) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Local_authority_code' AS column_name, COUNT(*) FILTER (WHERE Local_authority_code IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Local_authority_code) > 9) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Road_name' AS column_name, COUNT(*) FILTER (WHERE Road_name IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Road_name) > 20) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Road_category' AS column_name, COUNT(*) FILTER (WHERE Road_category IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Road_category) > 10) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Road_type' AS column_name, COUNT(*) FILTER (WHERE Road_type IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Road_type) > 5) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Start_junction_road_name' AS column_name, COUNT(*) FILTER (WHERE Start_junction_road_name IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Start_junction_road_name) > 255) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'End_junction_road_name' AS column_name, COUNT(*) FILTER (WHERE End_junction_road_name IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(End_junction_road_name) > 255) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Easting' AS column_name, COUNT(*) FILTER (WHERE Easting IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Easting) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Northing' AS column_name, COUNT(*) FILTER (WHERE Northing IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Northing) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Latitude' AS column_name, COUNT(*) FILTER (WHERE Latitude IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Latitude) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Longitude' AS column_name, COUNT(*) FILTER (WHERE Longitude IS NULL) AS nulls, CAST(COUNT(*) FILTER (WHERE length(Longitude) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Link_length_km' AS column_name, COUNT(*) FILTER (WHERE Link_length_km IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Link_length_km IS NOT NULL AND NOT regexp_full_match(Link_length_km, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Link_length_miles' AS column_name, COUNT(*) FILTER (WHERE Link_length_miles IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Link_length_miles IS NOT NULL AND NOT regexp_full_match(Link_length_miles, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Pedal_cycles' AS column_name, COUNT(*) FILTER (WHERE Pedal_cycles IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Pedal_cycles IS NOT NULL AND NOT (regexp_full_match(Pedal_cycles, '-?[0-9]+') AND TRY_CAST(Pedal_cycles AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Two_wheeled_motor_vehicles' AS column_name, COUNT(*) FILTER (WHERE Two_wheeled_motor_vehicles IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Two_wheeled_motor_vehicles IS NOT NULL AND NOT (regexp_full_match(Two_wheeled_motor_vehicles, '-?[0-9]+') AND TRY_CAST(Two_wheeled_motor_vehicles AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Cars_and_taxis' AS column_name, COUNT(*) FILTER (WHERE Cars_and_taxis IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Cars_and_taxis IS NOT NULL AND NOT (regexp_full_match(Cars_and_taxis, '-?[0-9]+') AND TRY_CAST(Cars_and_taxis AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'Buses_and_coaches' AS column_name, COUNT(*) FILTER (WHERE Buses_and_coaches IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE Buses_and_coaches IS NOT NULL AND NOT (regexp_full_match(Buses_and_coaches, '-?[0-9]+') AND TRY_CAST(Buses_and_coaches AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'LGVs' AS column_name, COUNT(*) FILTER (WHERE LGVs IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE LGVs IS NOT NULL AND NOT (regexp_full_match(LGVs, '-?[0-9]+') AND TRY_CAST(LGVs AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'HGVs_2_rigid_axle' AS column_name, COUNT(*) FILTER (WHERE HGVs_2_rigid_axle IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE HGVs_2_rigid_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_2_rigid_axle, '-?[0-9]+') AND TRY_CAST(HGVs_2_rigid_axle AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'HGVs_3_rigid_axle' AS column_name, COUNT(*) FILTER (WHERE HGVs_3_rigid_axle IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE HGVs_3_rigid_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_3_rigid_axle, '-?[0-9]+') AND TRY_CAST(HGVs_3_rigid_axle AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'HGVs_4_or_more_rigid_axle' AS column_name, COUNT(*) FILTER (WHERE HGVs_4_or_more_rigid_axle IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE HGVs_4_or_more_rigid_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_4_or_more_rigid_axle, '-?[0-9]+') AND TRY_CAST(HGVs_4_or_more_rigid_axle AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'HGVs_3_or_4_articulated_axle' AS column_name, COUNT(*) FILTER (WHERE HGVs_3_or_4_articulated_axle IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE HGVs_3_or_4_articulated_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_3_or_4_articulated_axle, '-?[0-9]+') AND TRY_CAST(HGVs_3_or_4_articulated_axle AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'HGVs_5_articulated_axle' AS column_name, COUNT(*) FILTER (WHERE HGVs_5_articulated_axle IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE HGVs_5_articulated_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_5_articulated_axle, '-?[0-9]+') AND TRY_CAST(HGVs_5_articulated_axle AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'HGVs_6_articulated_axle' AS column_name, COUNT(*) FILTER (WHERE HGVs_6_articulated_axle IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE HGVs_6_articulated_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_6_articulated_axle, '-?[0-9]+') AND TRY_CAST(HGVs_6_articulated_axle AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'All_HGVs' AS column_name, COUNT(*) FILTER (WHERE All_HGVs IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE All_HGVs IS NOT NULL AND NOT (regexp_full_match(All_HGVs, '-?[0-9]+') AND TRY_CAST(All_HGVs AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
UNION ALL
SELECT 'All_motor_vehicles' AS column_name, COUNT(*) FILTER (WHERE All_motor_vehicles IS NULL) AS nulls, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE All_motor_vehicles IS NOT NULL AND NOT (regexp_full_match(All_motor_vehicles, '-?[0-9]+') AND TRY_CAST(All_motor_vehicles AS BIGINT) IS NOT NULL)) AS BIGINT) AS bad_type FROM traffic_count_rows
