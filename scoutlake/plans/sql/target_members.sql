-- Each silver row with every requested cohort that it qualifies for.
SELECT t.target_id AS cohort, s.*
FROM cohort_targets AS t
JOIN {{players_cleaned_all_leagues}} AS s
    ON s.league_id = coalesce(t.league_id, 135)
    AND s.nationality = lower(trim(coalesce(t.nationality, 'colombia'), ' '))
    AND s.minutes_played >= coalesce(t.min_minutes, 900)
