-- The newest reading of each vital in each anchor's window.
-- uses: window_vitals
SELECT anchor_id, vital, recent_ms, recent_value FROM window_vitals WHERE label IS NOT NULL
