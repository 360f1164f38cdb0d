-- Orders whose number of line rows differs from their highest line number.
SELECT SalesOrderID,
       COUNT(*) AS LineCount,
       MAX(LineItem) AS LineItemCount,
       COUNT(DISTINCT LineItem) AS DistinctLines
FROM order_lines
GROUP BY SalesOrderID
HAVING COUNT(*) <> MAX(LineItem)
