-- Authority ids seen with more than one spelling.
WITH classified AS (
  SELECT *, CASE
    WHEN Count_point_id IS NOT NULL AND NOT (regexp_full_match(Count_point_id, '-?[0-9]+') AND TRY_CAST(Count_point_id AS BIGINT) IS NOT NULL) THEN 'Count_point_id|not a number'
    WHEN length(Direction_of_travel) > 1 THEN 'Direction_of_travel|too long'
    WHEN Year IS NOT NULL AND NOT (regexp_full_match(Year, '-?[0-9]+') AND TRY_CAST(Year AS BIGINT) IS NOT NULL) THEN 'Year|not a number'
    WHEN Count_date IS NOT NULL AND NOT (regexp_full_match(Count_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(Count_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'Count_date|not a date'
    WHEN hour IS NOT NULL AND NOT (regexp_full_match(hour, '-?[0-9]+') AND TRY_CAST(hour AS BIGINT) IS NOT NULL) THEN 'hour|not a number'
    WHEN Region_id IS NOT NULL AND NOT (regexp_full_match(Region_id, '-?[0-9]+') AND TRY_CAST(Region_id AS BIGINT) IS NOT NULL) THEN 'Region_id|not a number'
    WHEN length(Region_name) > 40 THEN 'Region_name|too long'
    WHEN length(Region_ons_code) > 9 THEN 'Region_ons_code|too long'
    WHEN Local_authority_id IS NOT NULL AND NOT (regexp_full_match(Local_authority_id, '-?[0-9]+') AND TRY_CAST(Local_authority_id AS BIGINT) IS NOT NULL) THEN 'Local_authority_id|not a number'
    WHEN length(Local_authority_name) > 50 THEN 'Local_authority_name|too long'
    WHEN length(Local_authority_code) > 9 THEN 'Local_authority_code|too long'
    WHEN length(Road_name) > 20 THEN 'Road_name|too long'
    WHEN length(Road_category) > 10 THEN 'Road_category|too long'
    WHEN length(Road_type) > 5 THEN 'Road_type|too long'
    WHEN length(Start_junction_road_name) > 255 THEN 'Start_junction_road_name|too long'
    WHEN length(End_junction_road_name) > 255 THEN 'End_junction_road_name|too long'
    WHEN length(Easting) > 50 THEN 'Easting|too long'
    WHEN length(Northing) > 50 THEN 'Northing|too long'
    WHEN length(Latitude) > 50 THEN 'Latitude|too long'
    WHEN length(Longitude) > 50 THEN 'Longitude|too long'
    WHEN Link_length_km IS NOT NULL AND NOT regexp_full_match(Link_length_km, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'Link_length_km|not a number'
    WHEN Link_length_miles IS NOT NULL AND NOT regexp_full_match(Link_length_miles, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'Link_length_miles|not a number'
    WHEN Pedal_cycles IS NOT NULL AND NOT (regexp_full_match(Pedal_cycles, '-?[0-9]+') AND TRY_CAST(Pedal_cycles AS BIGINT) IS NOT NULL) THEN 'Pedal_cycles|not a number'
    WHEN Two_wheeled_motor_vehicles IS NOT NULL AND NOT (regexp_full_match(Two_wheeled_motor_vehicles, '-?[0-9]+') AND TRY_CAST(Two_wheeled_motor_vehicles AS BIGINT) IS NOT NULL) THEN 'Two_wheeled_motor_vehicles|not a number'
    WHEN Cars_and_taxis IS NOT NULL AND NOT (regexp_full_match(Cars_and_taxis, '-?[0-9]+') AND TRY_CAST(Cars_and_taxis AS BIGINT) IS NOT NULL) THEN 'Cars_and_taxis|not a number'
    WHEN Buses_and_coaches IS NOT NULL AND NOT (regexp_full_match(Buses_and_coaches, '-?[0-9]+') AND TRY_CAST(Buses_and_coaches AS BIGINT) IS NOT NULL) THEN 'Buses_and_coaches|not a number'
    WHEN LGVs IS NOT NULL AND NOT (regexp_full_match(LGVs, '-?[0-9]+') AND TRY_CAST(LGVs AS BIGINT) IS NOT NULL) THEN 'LGVs|not a number'
    WHEN HGVs_2_rigid_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_2_rigid_axle, '-?[0-9]+') AND TRY_CAST(HGVs_2_rigid_axle AS BIGINT) IS NOT NULL) THEN 'HGVs_2_rigid_axle|not a number'
    WHEN HGVs_3_rigid_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_3_rigid_axle, '-?[0-9]+') AND TRY_CAST(HGVs_3_rigid_axle AS BIGINT) IS NOT NULL) THEN 'HGVs_3_rigid_axle|not a number'
    WHEN HGVs_4_or_more_rigid_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_4_or_more_rigid_axle, '-?[0-9]+') AND TRY_CAST(HGVs_4_or_more_rigid_axle AS BIGINT) IS NOT NULL) THEN 'HGVs_4_or_more_rigid_axle|not a number'
    WHEN HGVs_3_or_4_articulated_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_3_or_4_articulated_axle, '-?[0-9]+') AND TRY_CAST(HGVs_3_or_4_articulated_axle AS BIGINT) IS NOT NULL) THEN 'HGVs_3_or_4_articulated_axle|not a number'
    WHEN HGVs_5_articulated_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_5_articulated_axle, '-?[0-9]+') AND TRY_CAST(HGVs_5_articulated_axle AS BIGINT) IS NOT NULL) THEN 'HGVs_5_articulated_axle|not a number'
    WHEN HGVs_6_articulated_axle IS NOT NULL AND NOT (regexp_full_match(HGVs_6_articulated_axle, '-?[0-9]+') AND TRY_CAST(HGVs_6_articulated_axle AS BIGINT) IS NOT NULL) THEN 'HGVs_6_articulated_axle|not a number'
    WHEN All_HGVs IS NOT NULL AND NOT (regexp_full_match(All_HGVs, '-?[0-9]+') AND TRY_CAST(All_HGVs AS BIGINT) IS NOT NULL) THEN 'All_HGVs|not a number'
    WHEN All_motor_vehicles IS NOT NULL AND NOT (regexp_full_match(All_motor_vehicles, '-?[0-9]+') AND TRY_CAST(All_motor_vehicles AS BIGINT) IS NOT NULL) THEN 'All_motor_vehicles|not a number'
  END AS problem
  FROM traffic_count_rows
),
staged AS (
  SELECT CAST(Count_point_id AS BIGINT) AS Count_point_id, Direction_of_travel, CAST(Year AS BIGINT) AS Year, STRPTIME(Count_date, '%Y-%m-%d %H:%M:%S') AS Count_date, CAST(hour AS BIGINT) AS hour, CAST(Region_id AS BIGINT) AS Region_id, Region_name, Region_ons_code, CAST(Local_authority_id AS BIGINT) AS Local_authority_id, Local_authority_name, Local_authority_code, Road_name, Road_category, Road_type, Start_junction_road_name, End_junction_road_name, Easting, Northing, Latitude, Longitude, CAST(Link_length_km AS DOUBLE) AS Link_length_km, CAST(Link_length_miles AS DOUBLE) AS Link_length_miles, CAST(Pedal_cycles AS BIGINT) AS Pedal_cycles, CAST(Two_wheeled_motor_vehicles AS BIGINT) AS Two_wheeled_motor_vehicles, CAST(Cars_and_taxis AS BIGINT) AS Cars_and_taxis, CAST(Buses_and_coaches AS BIGINT) AS Buses_and_coaches, CAST(LGVs AS BIGINT) AS LGVs, CAST(HGVs_2_rigid_axle AS BIGINT) AS HGVs_2_rigid_axle, CAST(HGVs_3_rigid_axle AS BIGINT) AS HGVs_3_rigid_axle, CAST(HGVs_4_or_more_rigid_axle AS BIGINT) AS HGVs_4_or_more_rigid_axle, CAST(HGVs_3_or_4_articulated_axle AS BIGINT) AS HGVs_3_or_4_articulated_axle, CAST(HGVs_5_articulated_axle AS BIGINT) AS HGVs_5_articulated_axle, CAST(HGVs_6_articulated_axle AS BIGINT) AS HGVs_6_articulated_axle, CAST(All_HGVs AS BIGINT) AS All_HGVs, CAST(All_motor_vehicles AS BIGINT) AS All_motor_vehicles
  FROM classified WHERE problem IS NULL
),
quarantined AS (
  SELECT Count_point_id, Direction_of_travel, Year, Count_date, hour, Region_id, Region_name, Region_ons_code, Local_authority_id, Local_authority_name, Local_authority_code, Road_name, Road_category, Road_type, Start_junction_road_name, End_junction_road_name, Easting, Northing, Latitude, Longitude, Link_length_km, Link_length_miles, Pedal_cycles, Two_wheeled_motor_vehicles, Cars_and_taxis, Buses_and_coaches, LGVs, HGVs_2_rigid_axle, HGVs_3_rigid_axle, HGVs_4_or_more_rigid_axle, HGVs_3_or_4_articulated_axle, HGVs_5_articulated_axle, HGVs_6_articulated_axle, All_HGVs, All_motor_vehicles, split_part(problem, '|', 1) AS bad_column, split_part(problem, '|', 2) AS reason
  FROM classified WHERE problem IS NOT NULL
),
dim_direction AS (
  SELECT CAST(100 + ROW_NUMBER() OVER (ORDER BY d NULLS FIRST) AS SMALLINT) AS k_Direction_of_Travel,
         d AS Direction_of_Travel, CASE WHEN d = 'N' THEN 'North' WHEN d = 'S' THEN 'South' WHEN d = 'E' THEN 'East' WHEN d = 'W' THEN 'West' WHEN d = 'C' THEN 'Combined' WHEN d = 'J' THEN 'Unknown' ELSE 'Err' END AS Direction_Name
  FROM (SELECT DISTINCT Direction_of_travel AS d FROM staged)
),
dim_hour AS (
  SELECT CAST(200 + ROW_NUMBER() OVER (ORDER BY h NULLS FIRST) AS BIGINT) AS k_Hour, h AS Hour,
         CASE WHEN h = 0 THEN '12:00AM-12:59AM' WHEN h = 1 THEN '01:00AM-1:59AM' WHEN h = 3 THEN '03:00AM-03:59AM' WHEN h = 4 THEN '04:00AM-04:59AM' WHEN h = 5 THEN '05:00AM-05:59AM' WHEN h = 7 THEN '07:00AM-07:59AM' WHEN h = 8 THEN '08:00AM-08:59AM' WHEN h = 9 THEN '09:00AM-09:59AM' WHEN h = 10 THEN '10:00AM-10:59AM' WHEN h = 11 THEN '11:00AM-11:59AM' WHEN h = 12 THEN '12:00PM-12:59PM' WHEN h = 13 THEN '01:00PM-01:59PM' WHEN h = 14 THEN '02:00PM-02:59PM' WHEN h = 15 THEN '03:00PM-03:59PM' WHEN h = 16 THEN '04:00PM-04:59PM' WHEN h = 17 THEN '05:00PM-05:59PM' WHEN h = 18 THEN '06:00PM-06:59PM' ELSE 'Err' END AS Time_of_Day
  FROM (SELECT DISTINCT hour AS h FROM staged)
),
dim_road AS (
  SELECT CAST(300 + ROW_NUMBER() OVER (ORDER BY c NULLS FIRST, ty NULLS FIRST) AS BIGINT) AS k_Road_Category,
         c AS Road_Category, CASE WHEN c = 'MB' THEN 'Class B Road' WHEN c = 'MCU' THEN 'Class C Road' WHEN c = 'PA' THEN 'Class A Principal Road' WHEN c = 'PM' THEN 'Class A Principal Motorway' WHEN c = 'TA' THEN 'Class A Truck Road' WHEN c = 'TM' THEN 'Class A Truck Motorway' ELSE 'Err' END AS Category_Names, ty AS Road_Types
  FROM (SELECT DISTINCT Road_category AS c, Road_type AS ty FROM staged)
),
authority_candidates AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Local_authority_id ORDER BY Local_authority_name NULLS FIRST,
         Local_authority_code NULLS FIRST, Region_id NULLS FIRST, Region_name NULLS FIRST,
         Region_ons_code NULLS FIRST) AS rn
  FROM (SELECT DISTINCT Region_id, Region_name, Region_ons_code, Local_authority_id, Local_authority_name,
        Local_authority_code FROM staged)
),
dim_authority AS (
  SELECT Local_authority_id AS k_Local_Authority_ID, Region_id AS Region_ID, Region_name AS Region_Name,
         Region_ons_code AS Region_ons_Code, Local_authority_id AS Local_Authority_ID,
         Local_authority_name AS Local_Authority_Name, Local_authority_code AS Local_Authority_Code
  FROM authority_candidates WHERE Local_authority_id IS NOT NULL AND rn = 1
),
dim_calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS kDate, d AS Date, CAST(year(d) AS INTEGER) AS Year
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) g(d)
),
fact AS (
  SELECT s.Count_point_id, c.kDate, d.k_Direction_of_Travel, h.k_Hour, a.k_Local_Authority_ID, r.k_Road_Category,
         s.Latitude, s.Longitude, s.Pedal_cycles, s.Two_wheeled_motor_vehicles,
         COALESCE(s.Cars_and_taxis, 0) AS Cars_and_taxis, COALESCE(s.Buses_and_coaches, 0) AS Buses_and_coaches, COALESCE(s.LGVs, 0) AS LGVs, COALESCE(s.HGVs_2_rigid_axle, 0) AS HGVs_2_rigid_axle, COALESCE(s.HGVs_3_rigid_axle, 0) AS HGVs_3_rigid_axle, COALESCE(s.HGVs_4_or_more_rigid_axle, 0) AS HGVs_4_or_more_rigid_axle, COALESCE(s.HGVs_3_or_4_articulated_axle, 0) AS HGVs_3_or_4_articulated_axle, COALESCE(s.HGVs_5_articulated_axle, 0) AS HGVs_5_articulated_axle, COALESCE(s.HGVs_6_articulated_axle, 0) AS HGVs_6_articulated_axle
  FROM staged s
  JOIN dim_direction d ON s.Direction_of_travel = d.Direction_of_Travel
  JOIN dim_hour h ON s.hour = h.Hour
  JOIN dim_authority a ON s.Local_authority_id = a.Local_Authority_ID
  JOIN dim_road r ON s.Road_category = r.Road_Category AND s.Road_type IS NOT DISTINCT FROM r.Road_Types
  JOIN dim_calendar c ON s.Count_date = c.Date
)
SELECT Local_authority_id, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS rows
FROM (SELECT Local_authority_id, Region_id, Region_name, Region_ons_code, Local_authority_name, Local_authority_code,
             COUNT(*) AS n FROM staged GROUP BY ALL)
GROUP BY Local_authority_id HAVING COUNT(*) > 1
