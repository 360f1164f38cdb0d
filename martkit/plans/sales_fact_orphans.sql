-- Non-NULL order-line key values with no row in their dimension, with the lines carrying them.
SELECT 'territory' AS dimension, CAST(TerritoryID AS BIGINT) AS key_value, COUNT(*) AS lines
FROM order_lines
WHERE TerritoryID IS NOT NULL AND TerritoryID NOT IN (SELECT TerritoryID FROM sales_territories WHERE TerritoryID IS NOT NULL)
GROUP BY TerritoryID
UNION ALL
SELECT 'channel', CAST(OnlineOrderFlag AS BIGINT), COUNT(*)
FROM order_lines
WHERE OnlineOrderFlag IS NOT NULL AND OnlineOrderFlag NOT IN (SELECT OnlineOrderFlag FROM sales_channels WHERE OnlineOrderFlag IS NOT NULL)
GROUP BY OnlineOrderFlag
UNION ALL
SELECT 'calendar', CAST(bkDateKey AS BIGINT), COUNT(*)
FROM order_lines
WHERE bkDateKey IS NOT NULL AND bkDateKey NOT IN (SELECT bkDateKey FROM sales_calendar WHERE bkDateKey IS NOT NULL)
GROUP BY bkDateKey
