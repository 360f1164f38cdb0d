-- Each fact row's name with its class label.
WITH decoded AS (
  SELECT name, family, class, season, habitat,
         CASE WHEN habitat = '[g]' THEN 'Grass' WHEN habitat = '[g, l, m, d]' THEN 'Grass/Leaves/Meadows/Woods' WHEN habitat = '[g, l, d]' THEN 'Grass/Leaves/Woods' WHEN habitat = '[g, m]' THEN 'Grass/Meadows' WHEN habitat = '[g, m, d]' THEN 'Grass/Meadows/Woods' WHEN habitat = '[g, u, d]' THEN 'Grass/Urban/Woods' WHEN habitat = '[g, d]' THEN 'Grass/Woods' WHEN habitat = '[g, d, h]' THEN 'Grass/Woods/Heaths' WHEN habitat = '[g, h, d]' THEN 'Grass/Woods/Heaths' WHEN habitat = '[l]' THEN 'Leaves' WHEN habitat = '[l, h]' THEN 'Leaves/Heaths' WHEN habitat = '[l, d]' THEN 'Leaves/Woods' WHEN habitat = '[l, d, h]' THEN 'Leaves/Woods/Heaths' WHEN habitat = '[m]' THEN 'Meadows' WHEN habitat = '[m, h]' THEN 'Meadows/Heaths' WHEN habitat = '[m, d]' THEN 'Meadows/Woods' WHEN habitat = '[p, d]' THEN 'Paths/Woods' WHEN habitat = '[w]' THEN 'Waste' WHEN habitat = '[d]' THEN 'Woods' WHEN habitat = '[d, h]' THEN 'Woods/Heaths' WHEN habitat = '[h,d]' THEN 'Woods/Heaths' WHEN habitat = '[h, d]' THEN 'Woods/Heaths' ELSE 'ERROR' END AS hab,
         CASE WHEN season = '[s, u, a, w]' THEN 'All Year' WHEN season = '[a]' THEN 'Autumn' WHEN season = '[a, w]' THEN 'Autumn/Winter' WHEN season = '[s]' THEN 'Spring' WHEN season = '[s, a, w]' THEN 'Spring/Autumn/Winter' WHEN season = '[s, u]' THEN 'Spring/Summer' WHEN season = '[s, u, a]' THEN 'Spring/Summer/Autumn' WHEN season = '[u]' THEN 'Summer' WHEN season = '[u, a]' THEN 'Summer/Autumn' WHEN season = '[u, a, w]' THEN 'Summer/Autumn/Winter' ELSE 'ERROR' END AS sea,
         CASE WHEN class = 'e' THEN 'Edible' WHEN class = 'p' THEN 'Poisonous/Unknown Toxicity' ELSE 'Err' END AS cls
  FROM mushroom_samples
),
family_dim AS (
  SELECT CAST(100 + ROW_NUMBER() OVER (ORDER BY Family NULLS FIRST) AS BIGINT) AS FamilyID, Family
  FROM (SELECT DISTINCT family AS Family FROM decoded)
),
habitat_dim AS (
  SELECT CAST(200 + ROW_NUMBER() OVER (ORDER BY Habitats) AS BIGINT) AS HabitatID, Habitats
  FROM (SELECT DISTINCT hab AS Habitats FROM decoded)
),
season_dim AS (
  SELECT CAST(300 + ROW_NUMBER() OVER (ORDER BY Seasons) AS BIGINT) AS SeasonID, Seasons
  FROM (SELECT DISTINCT sea AS Seasons FROM decoded)
),
class_dim AS (
  SELECT CAST(CASE cls WHEN 'Edible' THEN 0 WHEN 'Poisonous/Unknown Toxicity' THEN 1 ELSE -99 END AS INTEGER) AS MushroomClassID, cls AS Class FROM (SELECT DISTINCT cls FROM decoded)
),
fact AS (
  SELECT DISTINCT d.name AS MushroomName,
         CASE WHEN d.class IS NULL THEN NULL ELSE CAST(CASE d.cls WHEN 'Edible' THEN 0
              WHEN 'Poisonous/Unknown Toxicity' THEN 1 ELSE -99 END AS INTEGER) END AS MushroomClassID,
         s.SeasonID, f.FamilyID, h.HabitatID
  FROM decoded d
  LEFT JOIN season_dim s ON d.season IS NOT NULL AND s.Seasons = d.sea
  LEFT JOIN family_dim f ON f.Family = d.family
  LEFT JOIN habitat_dim h ON h.Habitats = d.hab
)
SELECT f.MushroomName, c.Class FROM fact f JOIN class_dim c ON c.MushroomClassID = f.MushroomClassID
