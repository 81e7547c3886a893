-- Orders per drug group inside each anchor's window.
-- uses: window_orders
SELECT * EXCLUDE (label) FROM window_orders WHERE label IS NOT NULL
