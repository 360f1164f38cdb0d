-- Mean and spread of each asset's change since the day before, per day of the week.
WITH daily AS (
  SELECT crypto_name, date, LAST(close ORDER BY column1) AS close FROM asset_quotes
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND date BETWEEN DATE '2012-01-01' AND DATE '2025-12-31'
  GROUP BY ALL
),
change AS (
  SELECT d.crypto_name, d.date, d.close / b.close - 1 AS value
  FROM daily d JOIN daily b ON b.crypto_name = d.crypto_name AND b.date = d.date - 1
  WHERE b.close <> 0
)
SELECT crypto_name AS Crypto, CAST(dayofweek(date) + 1 AS INTEGER) AS DayOfWeek, dayname(date) AS DayName,
       COUNT(*) AS Returns, AVG(value) AS MeanReturn, STDDEV_SAMP(value) AS StdDevReturn
FROM change GROUP BY ALL
