-- Staged quotes whose date finds no calendar day, per asset name and date.
WITH staged AS (
  SELECT q.* FROM asset_quotes q
  WHERE q.column1 IN (SELECT column1 FROM asset_quotes
                      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                        AND column1 IS NOT NULL)
),
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS bkDateKey, CAST(d AS DATE) AS Date,
         CAST(year(d) AS INTEGER) AS Year, CAST(dayofyear(d) AS INTEGER) AS DayOfYear
  FROM generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)
)
SELECT crypto_name, date, COUNT(*) AS rows FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE c.Date = s.date)
GROUP BY crypto_name, date
