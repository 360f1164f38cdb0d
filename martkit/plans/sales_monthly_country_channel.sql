-- Orders, lines and exact sales per year, month, country and channel over matched lines.
SELECT c.Year, c.Month, t.SalesCountry AS Country, ch.Channel,
       COUNT(DISTINCT l.SalesOrderID) AS Orders,
       COUNT(*) AS Lines,
       CAST(SUM(l.LineTotal) AS DECIMAL(34, 4)) AS TotalSales
FROM order_lines l
JOIN sales_territories t ON l.TerritoryID = t.TerritoryID
JOIN sales_channels ch ON l.OnlineOrderFlag = ch.OnlineOrderFlag
JOIN sales_calendar c ON l.bkDateKey = c.bkDateKey
GROUP BY c.Year, c.Month, t.SalesCountry, ch.Channel
