-- Row numbers carried by more than one raw quote, and NULL row numbers.
SELECT column1, COUNT(*) AS copies FROM asset_quotes GROUP BY column1
HAVING COUNT(*) > 1 OR column1 IS NULL
