SELECT parts[1] AS street, parts[2] AS city, parts[3] AS country, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       count(DISTINCT (o.street, o.city, o.country)) AS spellings
FROM (
    SELECT *, [trim(regexp_replace(lower(nfc_normalize(part)), '[ \t\r\n]+', ' ', 'g'), ' ') FOR part IN [street, city, country]] AS parts
    FROM addressed_order WHERE customer_id IS NOT NULL
) o
WHERE parts[1] != '' AND parts[2] != '' AND parts[3] != ''
GROUP BY parts HAVING customers >= 2
