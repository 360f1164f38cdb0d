-- Labels that more than one raw code decodes to, per decoding.
SELECT 'class' AS lookup, label, COUNT(*) AS codes, CAST(SUM(n) AS BIGINT) AS sample_rows
FROM (SELECT code, CASE WHEN code = 'e' THEN 'Edible' WHEN code = 'p' THEN 'Poisonous/Unknown Toxicity' ELSE 'Err' END AS label, n FROM (SELECT class AS code, COUNT(*) AS n FROM mushroom_samples GROUP BY class))
GROUP BY label HAVING COUNT(*) > 1
UNION ALL
SELECT 'season' AS lookup, label, COUNT(*) AS codes, CAST(SUM(n) AS BIGINT) AS sample_rows
FROM (SELECT code, CASE WHEN code = '[s, u, a, w]' THEN 'All Year' WHEN code = '[a]' THEN 'Autumn' WHEN code = '[a, w]' THEN 'Autumn/Winter' WHEN code = '[s]' THEN 'Spring' WHEN code = '[s, a, w]' THEN 'Spring/Autumn/Winter' WHEN code = '[s, u]' THEN 'Spring/Summer' WHEN code = '[s, u, a]' THEN 'Spring/Summer/Autumn' WHEN code = '[u]' THEN 'Summer' WHEN code = '[u, a]' THEN 'Summer/Autumn' WHEN code = '[u, a, w]' THEN 'Summer/Autumn/Winter' ELSE 'ERROR' END AS label, n FROM (SELECT season AS code, COUNT(*) AS n FROM mushroom_samples GROUP BY season))
GROUP BY label HAVING COUNT(*) > 1
UNION ALL
SELECT 'habitat' AS lookup, label, COUNT(*) AS codes, CAST(SUM(n) AS BIGINT) AS sample_rows
FROM (SELECT code, CASE WHEN code = '[g]' THEN 'Grass' WHEN code = '[g, l, m, d]' THEN 'Grass/Leaves/Meadows/Woods' WHEN code = '[g, l, d]' THEN 'Grass/Leaves/Woods' WHEN code = '[g, m]' THEN 'Grass/Meadows' WHEN code = '[g, m, d]' THEN 'Grass/Meadows/Woods' WHEN code = '[g, u, d]' THEN 'Grass/Urban/Woods' WHEN code = '[g, d]' THEN 'Grass/Woods' WHEN code = '[g, d, h]' THEN 'Grass/Woods/Heaths' WHEN code = '[g, h, d]' THEN 'Grass/Woods/Heaths' WHEN code = '[l]' THEN 'Leaves' WHEN code = '[l, h]' THEN 'Leaves/Heaths' WHEN code = '[l, d]' THEN 'Leaves/Woods' WHEN code = '[l, d, h]' THEN 'Leaves/Woods/Heaths' WHEN code = '[m]' THEN 'Meadows' WHEN code = '[m, h]' THEN 'Meadows/Heaths' WHEN code = '[m, d]' THEN 'Meadows/Woods' WHEN code = '[p, d]' THEN 'Paths/Woods' WHEN code = '[w]' THEN 'Waste' WHEN code = '[d]' THEN 'Woods' WHEN code = '[d, h]' THEN 'Woods/Heaths' WHEN code = '[h,d]' THEN 'Woods/Heaths' WHEN code = '[h, d]' THEN 'Woods/Heaths' ELSE 'ERROR' END AS label, n FROM (SELECT habitat AS code, COUNT(*) AS n FROM mushroom_samples GROUP BY habitat))
GROUP BY label HAVING COUNT(*) > 1
