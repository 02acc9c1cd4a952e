-- Each usable city's line to its country's busiest usable city, its boundary, WKT text and length.
WITH pts AS (SELECT * FROM city_points WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
hc AS (SELECT country, city, count(*) AS hits FROM all_sessions_raw GROUP BY country, city),
hub AS (SELECT country, city_id AS hub_city_id, lon AS hlon, lat AS hlat FROM (
          SELECT p.*, row_number() OVER (PARTITION BY p.country ORDER BY hc.hits DESC, p.city_id) AS rn
          FROM pts p JOIN hc ON hc.country = p.country AND hc.city = p.city) WHERE rn = 1),
r AS (SELECT p.city_id, h.hub_city_id, p.lon, p.lat, h.hlon, h.hlat FROM pts p JOIN hub h ON h.country = p.country)
SELECT city_id, hub_city_id,
       [struct_pack(lon := lon, lat := lat), struct_pack(lon := hlon, lat := hlat)] AS line,
       CASE WHEN lon = hlon AND lat = hlat THEN CAST([] AS STRUCT(lon DOUBLE, lat DOUBLE)[])
            ELSE [struct_pack(lon := lon, lat := lat), struct_pack(lon := hlon, lat := hlat)] END AS boundary,
       'LINESTRING(' || regexp_replace(CAST(lon AS VARCHAR), '\.0$', '') || ' '
         || regexp_replace(CAST(lat AS VARCHAR), '\.0$', '') || ', '
         || regexp_replace(CAST(hlon AS VARCHAR), '\.0$', '') || ' '
         || regexp_replace(CAST(hlat AS VARCHAR), '\.0$', '') || ')' AS line_wkt,
       2 * 6371008.8 * asin(sqrt(least(1.0,
         pow(sin(radians(hlat - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(hlat)) * pow(sin(radians(hlon - lon) / 2), 2)))) AS metres
FROM r
