-- Yearly totals per authority before and after the recount replaces the years that it covers.
WITH delivered AS (
  SELECT false AS recount, * FROM traffic_count_rows UNION ALL SELECT true, * FROM traffic_recount_rows
),
good AS (
  SELECT * FROM delivered
  WHERE TRY_CAST(regexp_replace(COALESCE(COLUMNS('^(Count_point_id|Year|hour|Region_id|Local_authority_id|Pedal_cycles|Two_.*|Cars_.*|Buses_.*|LGVs|HGVs_.*|All_.*)$'), '0'), '[^0-9-]', 'x', 'g') AS BIGINT) IS NOT NULL
    AND regexp_full_match(COALESCE(COLUMNS('^Link_length_.*$'), '0'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
    AND TRY_STRPTIME(COALESCE(Count_date, '2000-01-01 00:00:00'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND COALESCE(length(Direction_of_travel), 0) <= 1 AND COALESCE(length(Region_name), 0) <= 40
    AND COALESCE(length(COLUMNS('^(Region_ons_code|Local_authority_code)$')), 0) <= 9
    AND COALESCE(length(Local_authority_name), 0) <= 50 AND COALESCE(length(Road_name), 0) <= 20
    AND COALESCE(length(Road_category), 0) <= 10 AND COALESCE(length(Road_type), 0) <= 5
    AND COALESCE(length(COLUMNS('^(Start|End)_junction_road_name$')), 0) <= 255
    AND COALESCE(length(COLUMNS('^(Easting|Northing|Latitude|Longitude)$')), 0) <= 50
),
fact AS (
  SELECT recount, CAST(Local_authority_id AS BIGINT) AS authority, CAST(left(Count_date, 4) AS INTEGER) AS yr,
         CAST(Count_point_id AS BIGINT) AS point,
         CAST(COALESCE(Cars_and_taxis, '0') AS BIGINT) + CAST(COALESCE(Buses_and_coaches, '0') AS BIGINT)
         + CAST(COALESCE(LGVs, '0') AS BIGINT) + CAST(COALESCE(HGVs_2_rigid_axle, '0') AS BIGINT)
         + CAST(COALESCE(HGVs_3_rigid_axle, '0') AS BIGINT) + CAST(COALESCE(HGVs_4_or_more_rigid_axle, '0') AS BIGINT)
         + CAST(COALESCE(HGVs_3_or_4_articulated_axle, '0') AS BIGINT)
         + CAST(COALESCE(HGVs_5_articulated_axle, '0') AS BIGINT)
         + CAST(COALESCE(HGVs_6_articulated_axle, '0') AS BIGINT) AS vehicles
  FROM good
  WHERE Direction_of_travel IS NOT NULL AND hour IS NOT NULL AND Local_authority_id IS NOT NULL
    AND Road_category IS NOT NULL AND Count_date LIKE '% 00:00:00' AND left(Count_date, 4) BETWEEN '2000' AND '2024'
),
sides AS (
  SELECT *, NOT recount AS is_before,
         recount OR yr NOT IN (SELECT yr FROM fact WHERE recount) AS is_after
  FROM fact
)
SELECT authority AS Local_Authority_ID, yr AS Year,
       COUNT(*) FILTER (is_before) AS count_rows_before, COUNT(*) FILTER (is_after) AS count_rows,
       CAST(COALESCE(SUM(vehicles) FILTER (is_before), 0) AS BIGINT) AS vehicles_before,
       CAST(COALESCE(SUM(vehicles) FILTER (is_after), 0) AS BIGINT) AS vehicles,
       COUNT(DISTINCT point) FILTER (is_before) AS count_points_before,
       COUNT(DISTINCT point) FILTER (is_after) AS count_points
FROM sides GROUP BY ALL
