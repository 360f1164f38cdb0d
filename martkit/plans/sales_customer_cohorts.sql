-- Customers of each starting quarter who buy again in later quarters, with orders and sales.
WITH line AS (
  SELECT l.*, c.Year * 4 + c.Quarter - 1 AS quarter
  FROM order_lines l JOIN sales_calendar c ON c.bkDateKey = l.bkDateKey
),
cohort AS (SELECT CustomerID, MIN(quarter) AS start FROM line GROUP BY CustomerID)
SELECT CAST(start // 4 AS INTEGER) AS CohortYear, CAST(start % 4 + 1 AS INTEGER) AS CohortQuarter,
       CAST(quarter - start AS INTEGER) AS QuartersSince, COUNT(DISTINCT CustomerID) AS Customers,
       COUNT(DISTINCT SalesOrderID) AS Orders, CAST(SUM(LineTotal) AS DECIMAL(34, 4)) AS TotalSales
FROM line JOIN cohort USING (CustomerID) GROUP BY ALL
