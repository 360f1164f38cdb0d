-- Quotes whose row number belongs to a quote with all four prices present.
WITH staged AS (
  SELECT q.* FROM asset_quotes q
  WHERE q.column1 IN (SELECT column1 FROM asset_quotes
                      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                        AND column1 IS NOT NULL)
)
SELECT * FROM staged
