-- Players per name as written.
SELECT name, count(*) AS player_count FROM players GROUP BY name
