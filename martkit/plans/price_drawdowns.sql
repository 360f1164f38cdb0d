-- Deepest fall of each asset's close from an earlier peak, with its dates and recovery.
WITH daily AS (
  SELECT crypto_name AS Crypto, date, LAST(close ORDER BY column1) AS close FROM asset_quotes
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND date BETWEEN DATE '2012-01-01' AND DATE '2025-12-31'
  GROUP BY ALL
),
usable AS (SELECT * FROM daily WHERE isfinite(close) AND close > 0),
falls AS (
  SELECT *, MAX(close) OVER (PARTITION BY Crypto ORDER BY date) AS peak FROM usable
),
worst AS (
  SELECT *, close / peak - 1 AS fall FROM falls
  QUALIFY ROW_NUMBER() OVER (PARTITION BY Crypto ORDER BY close / peak - 1, date) = 1
)
SELECT w.Crypto, w.fall AS Drawdown,
       CASE WHEN fall < 0 THEN (SELECT MAX(date) FROM usable u WHERE u.Crypto = w.Crypto AND u.date <= w.date AND u.close = w.peak) END AS PeakDate,
       CASE WHEN fall < 0 THEN w.peak END AS PeakClose,
       CASE WHEN fall < 0 THEN w.date END AS TroughDate,
       CASE WHEN fall < 0 THEN w.close END AS TroughClose,
       CASE WHEN fall < 0 THEN (SELECT MIN(date) FROM usable u WHERE u.Crypto = w.Crypto AND u.date > w.date AND u.close >= w.peak) END AS RecoveryDate
FROM worst w
