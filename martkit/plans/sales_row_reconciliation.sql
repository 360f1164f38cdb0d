-- Row counts per stage of the sales mart.
WITH matched AS (
  SELECT l.*
  FROM order_lines l
  JOIN sales_territories t ON l.TerritoryID = t.TerritoryID
  JOIN sales_channels ch ON l.OnlineOrderFlag = ch.OnlineOrderFlag
  JOIN sales_calendar c ON l.bkDateKey = c.bkDateKey
),
by_order AS (
  SELECT DISTINCT m.SalesOrderID, c.Date, t.SalesCountry, ch.Channel
  FROM matched m
  JOIN sales_territories t ON m.TerritoryID = t.TerritoryID
  JOIN sales_channels ch ON m.OnlineOrderFlag = ch.OnlineOrderFlag
  JOIN sales_calendar c ON m.bkDateKey = c.bkDateKey
),
summary AS (
  SELECT DISTINCT SalesOrderID, bkDateKey, OnlineOrderFlag, CustomerID, SalesPersonID, TerritoryID, ShipMethodID
  FROM order_lines
)
SELECT 'lines_in' AS stage, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_lines
UNION ALL SELECT 'lines_matched', COUNT(*) FROM matched
UNION ALL SELECT 'lines_dropped', (SELECT COUNT(*) FROM order_lines) - (SELECT COUNT(*) FROM matched)
UNION ALL SELECT 'orders_out', COUNT(*) FROM by_order
UNION ALL SELECT 'summary_rows', COUNT(*) FROM summary
