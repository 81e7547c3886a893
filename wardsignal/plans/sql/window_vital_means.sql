-- The mean of each vital in each anchor's window.
-- uses: window_vitals
SELECT anchor_id, vital, readings, mean_value
FROM window_vitals
WHERE label IS NOT NULL AND readings > 0
