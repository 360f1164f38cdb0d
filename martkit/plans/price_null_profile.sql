-- Raw quotes missing any of the four prices.
SELECT * FROM asset_quotes WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
