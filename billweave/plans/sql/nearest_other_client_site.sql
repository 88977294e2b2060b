WITH sites AS (
    SELECT DISTINCT customer_name, lat, lon FROM located_projects WHERE customer_name IS NOT NULL
), distances AS (
    -- A quarter of a degree of latitude is more than 25 km.
    SELECT a.*, b.customer_name AS other_customer, b.lat AS other_lat, b.lon AS other_lon,
           round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))))::BIGINT
               AS distance_m
    FROM sites a
    JOIN sites b ON a.customer_name <> b.customer_name AND b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25
)
SELECT *
FROM sites LEFT JOIN (SELECT * FROM distances WHERE distance_m <= 25000) USING (customer_name, lat, lon)
QUALIFY row_number() OVER (
    PARTITION BY customer_name, lat, lon ORDER BY distance_m, other_customer, other_lat, other_lon) = 1
