-- The feed as stored, names lower-cased.
SELECT * FROM attribution
