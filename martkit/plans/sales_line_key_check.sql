-- Order and line-number pairs carried by more than one line, and every pair with a NULL member.
SELECT SalesOrderID, LineItem, COUNT(*) AS copies
FROM order_lines
GROUP BY SalesOrderID, LineItem
HAVING COUNT(*) > 1 OR SalesOrderID IS NULL OR LineItem IS NULL
