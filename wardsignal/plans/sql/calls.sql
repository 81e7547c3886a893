-- Every call, in any stay.
-- uses: chart
SELECT * FROM chart WHERE is_valid AND event_cd = '54411998'
