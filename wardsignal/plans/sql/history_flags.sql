-- The history flags of each anchor.
-- uses: window_flags
SELECT * EXCLUDE (label) FROM window_flags WHERE label IS NOT NULL
