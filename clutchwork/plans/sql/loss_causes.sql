-- The statuses that record a loss, with their outcome and fate mark.
SELECT *
FROM (
    VALUES
        ('Failed-Predation', 'predation', 'p'),
        ('Failed-Abandoned', 'abandoned', 'a'),
        ('Failed-Weather', 'weather', 'w'),
        ('Failed-Flooded', 'flooded', 'f'),
        ('Failed-Unknown', 'unknown', 'u'),
        ('Unknown Outcome', 'unknown', 'u')
) AS causes (status, cause, mark)
