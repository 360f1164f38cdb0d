-- The traffic fact as if refused rows had been delivered repaired: bad numbers and dates NULL, long texts cut.
WITH repaired AS (
  SELECT TRY_CAST(regexp_replace(COLUMNS('^(Count_point_id|hour|Local_authority_id|Pedal_cycles|Two_.*|Cars_.*|Buses_.*|LGVs|HGVs_.*)$'), '[^0-9-]', 'x', 'g') AS BIGINT),
         TRY_STRPTIME(Count_date, '%Y-%m-%d %H:%M:%S') AS counted, left(Direction_of_travel, 1) AS direction,
         left(Road_category, 10) AS category, left(Road_type, 5) AS type,
         left(Latitude, 50) AS lat, left(Longitude, 50) AS lon
  FROM traffic_count_rows
)
SELECT Count_point_id, CAST(counted AS DATE) AS Date, direction AS Direction_of_travel, hour AS Hour,
       Local_authority_id AS Local_Authority_ID, category AS Road_Category, type AS Road_Types,
       lat AS Latitude, lon AS Longitude, Pedal_cycles, Two_wheeled_motor_vehicles,
       COALESCE(Cars_and_taxis, 0) AS Cars_and_taxis, COALESCE(Buses_and_coaches, 0) AS Buses_and_coaches,
       COALESCE(LGVs, 0) AS LGVs, COALESCE(HGVs_2_rigid_axle, 0) AS HGVs_2_rigid_axle,
       COALESCE(HGVs_3_rigid_axle, 0) AS HGVs_3_rigid_axle,
       COALESCE(HGVs_4_or_more_rigid_axle, 0) AS HGVs_4_or_more_rigid_axle,
       COALESCE(HGVs_3_or_4_articulated_axle, 0) AS HGVs_3_or_4_articulated_axle,
       COALESCE(HGVs_5_articulated_axle, 0) AS HGVs_5_articulated_axle,
       COALESCE(HGVs_6_articulated_axle, 0) AS HGVs_6_articulated_axle
FROM repaired
WHERE direction IS NOT NULL AND hour IS NOT NULL AND Local_authority_id IS NOT NULL AND category IS NOT NULL
  AND counted = CAST(counted AS DATE) AND year(counted) BETWEEN 2000 AND 2024
