-- Fact rows per asset and year against the number of days in the year.
WITH staged AS (
  SELECT q.* FROM asset_quotes q
  WHERE q.column1 IN (SELECT column1 FROM asset_quotes
                      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                        AND column1 IS NOT NULL)
),
asset AS (
  SELECT CAST(1000 + ROW_NUMBER() OVER (ORDER BY crypto_name NULLS FIRST) AS BIGINT) AS CryptoID,
         crypto_name AS Crypto
  FROM (SELECT DISTINCT crypto_name FROM staged)
),
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS bkDateKey, CAST(d AS DATE) AS Date,
         CAST(year(d) AS INTEGER) AS Year, CAST(dayofyear(d) AS INTEGER) AS DayOfYear
  FROM generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)
),
fact AS (
  SELECT a.CryptoID, c.bkDateKey, s.open AS OpenPrice, s.high AS HighPrice, s.low AS LowPrice,
         s.close AS ClosePrice, s.volume AS Quantity, s.marketCap AS MarketCap
  FROM staged s JOIN cal c ON s.date = c.Date JOIN asset a ON a.Crypto = s.crypto_name
),
last_day AS (SELECT Year, MAX(DayOfYear) AS DaysInYear FROM cal GROUP BY Year)
SELECT a.Crypto, c.Year, COUNT(*) AS quote_rows, ANY_VALUE(l.DaysInYear) AS DaysInYear
FROM fact f JOIN asset a ON a.CryptoID = f.CryptoID JOIN cal c ON c.bkDateKey = f.bkDateKey
JOIN last_day l ON l.Year = c.Year
GROUP BY a.Crypto, c.Year
