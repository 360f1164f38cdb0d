-- Weekly open, high, low, close and quantity per asset; weeks begin on Sunday and on 1 January.
WITH quote AS (
  SELECT DISTINCT ON (column1) * FROM asset_quotes
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND date BETWEEN DATE '2012-01-01' AND DATE '2025-12-31'
)
SELECT crypto_name AS Crypto, CAST(year(date) AS INTEGER) AS Year,
       CAST((dayofyear(date) - 1 + dayofweek(date_trunc('year', date))) // 7 + 1 AS INTEGER) AS Week,
       MIN(date) AS FirstDate, MAX(date) AS LastDate,
       FIRST(open ORDER BY date, column1) AS OpenPrice, MAX(high) AS HighPrice, MIN(low) AS LowPrice,
       LAST(close ORDER BY date, column1) AS ClosePrice, SUM(volume) AS Quantity,
       COUNT(DISTINCT date) AS QuoteDays
FROM quote GROUP BY ALL
