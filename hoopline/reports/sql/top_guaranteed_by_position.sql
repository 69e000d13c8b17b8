-- uses: guarantee_ranking
SELECT site, position, own_place::INTEGER AS place, name, g, exp, age, guaranteed
FROM (
    SELECT *, row_number() OVER (PARTITION BY site, position ORDER BY place) AS own_place
    FROM guarantee_ranking
)
WHERE own_place <= 10
