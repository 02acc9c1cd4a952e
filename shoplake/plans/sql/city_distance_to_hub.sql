-- Distance of each usable city to its country's busiest usable city.
WITH pts AS (SELECT * FROM city_points WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
hc AS (SELECT country, city, count(*) AS hits FROM all_sessions_raw GROUP BY country, city),
hub AS (SELECT country, city_id AS hub_city_id, lon AS hlon, lat AS hlat FROM (
          SELECT p.*, row_number() OVER (PARTITION BY p.country ORDER BY hc.hits DESC, p.city_id) AS rn
          FROM pts p JOIN hc ON hc.country = p.country AND hc.city = p.city) WHERE rn = 1)
SELECT p.city_id, p.country, p.city, h.hub_city_id,
       2 * 6371008.8 * asin(sqrt(least(1.0,
         pow(sin(radians(h.hlat - p.lat) / 2), 2)
         + cos(radians(p.lat)) * cos(radians(h.hlat)) * pow(sin(radians(h.hlon - p.lon) / 2), 2)))) AS metres
FROM pts p JOIN hub h ON h.country = p.country
