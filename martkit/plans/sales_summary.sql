-- Highest line number and exact subtotal sum per order and its six header keys.
SELECT SalesOrderID, bkDateKey, OnlineOrderFlag, CustomerID, SalesPersonID, TerritoryID, ShipMethodID,
       MAX(LineItem) AS LineItemCount,
       CAST(SUM(SubTotal) AS DECIMAL(28, 2)) AS Total
FROM order_lines
GROUP BY SalesOrderID, bkDateKey, OnlineOrderFlag, CustomerID, SalesPersonID, TerritoryID, ShipMethodID
