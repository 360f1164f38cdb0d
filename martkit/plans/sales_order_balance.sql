-- Each order's subtotal against its lines, copies counted once, and its total in the order summary.
WITH once AS (
  SELECT SalesOrderID, LineItem, MAX(LineTotal) AS LineTotal, MAX(SubTotal) AS SubTotal, SUM(SubTotal) AS Total
  FROM order_lines GROUP BY SalesOrderID, LineItem
)
SELECT SalesOrderID, COUNT(*) AS LineCount, CAST(SUM(LineTotal) AS DECIMAL(34, 4)) AS LineSum,
       MAX(SubTotal) AS SubTotal, CAST(MAX(SubTotal) - SUM(LineTotal) AS DECIMAL(34, 4)) AS Difference,
       CAST(SUM(Total) AS DECIMAL(38, 2)) AS SummaryTotal
FROM once GROUP BY SalesOrderID
