-- Distinct staged asset names keyed from 1001 in binary order.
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
)
SELECT * FROM asset
