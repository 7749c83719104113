-- The reviews written after at least an hour of play.
SELECT * FROM reviews WHERE playtime >= 60
