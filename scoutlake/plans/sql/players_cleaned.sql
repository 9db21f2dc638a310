FROM {{players_cleaned_all_leagues}} WHERE league_id = 135
