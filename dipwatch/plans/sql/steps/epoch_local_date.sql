-- The qualifying reviews of entities with a zone, each with its local day.
SELECT * EXCLUDE (zone, qualifies) FROM dated_reviews WHERE qualifies AND zone IS NOT NULL
