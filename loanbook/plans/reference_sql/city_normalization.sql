SELECT raw_city, clean_city, row_count FROM (
    SELECT city AS raw_city,
           array_to_string(list_transform(range(1, length(c) + 1),
               lambda i: CASE WHEN i = 1 OR regexp_full_match(substring(c, i - 1, 1), '[DL]')
                              THEN upper(substring(c, i, 1)) ELSE lower(substring(c, i, 1)) END), '') AS clean_city,
           row_count
    FROM (SELECT city, regexp_replace(city, '^[WS]+|[WS]+$', '', 'g') AS c, count(*) AS row_count
          FROM customers WHERE city IS NOT NULL GROUP BY city) g) t
