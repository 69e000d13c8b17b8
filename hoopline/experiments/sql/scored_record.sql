-- Each record once, with its outcome; that is null if the record is not usable.
SELECT DISTINCT
    *,
    CASE
        WHEN label = 0 AND prediction = 0 THEN 'tn'
        WHEN label = 0 AND prediction = 1 THEN 'fp'
        WHEN label = 1 AND prediction = 0 THEN 'fn'
        WHEN label = 1 AND prediction = 1 THEN 'tp'
    END AS outcome
FROM holdout_log
