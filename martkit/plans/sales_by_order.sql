-- Line count and exact line-total sum per order with its date attributes, country and channel.
SELECT l.SalesOrderID, c.Date, c.Year, c.Quarter, c.Month, c.MonthName,
       t.SalesCountry AS Country, ch.Channel,
       COUNT(l.LineItem) AS LineCount,
       CAST(SUM(l.LineTotal) AS DECIMAL(34, 4)) AS TotalSales
FROM order_lines l
JOIN sales_territories t ON l.TerritoryID = t.TerritoryID
JOIN sales_channels ch ON l.OnlineOrderFlag = ch.OnlineOrderFlag
JOIN sales_calendar c ON l.bkDateKey = c.bkDateKey
GROUP BY l.SalesOrderID, c.Date, c.Year, c.Quarter, c.Month, c.MonthName, t.SalesCountry, ch.Channel
