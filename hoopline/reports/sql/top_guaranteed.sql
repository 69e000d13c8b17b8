-- uses: guarantee_ranking
SELECT place::INTEGER AS place, site, name, position, g, exp, age, guaranteed
FROM guarantee_ranking
WHERE place <= 10
