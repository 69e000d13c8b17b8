-- uses: load_row, refused_sites
SELECT * REPLACE (
    wins::INTEGER AS wins,
    loss::INTEGER AS loss,
    birth_year::INTEGER AS birth_year,
    age::INTEGER AS age,
    guaranteed::INTEGER AS guaranteed,
    weight::DOUBLE AS weight,
    g::DOUBLE AS g,
    gs::DOUBLE AS gs
)
FROM load_row
ANTI JOIN refused_sites USING (site)
