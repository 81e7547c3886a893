-- Body mass index and obesity per scoring window.
-- uses: window_body_mass
SELECT * EXCLUDE (anchor_id) FROM window_body_mass WHERE obs_nbr IS NOT NULL
