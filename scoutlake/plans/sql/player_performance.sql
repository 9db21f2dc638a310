FROM {{players_cleaned}} WHERE nationality = 'colombia'
