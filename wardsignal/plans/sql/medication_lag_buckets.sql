-- Doses in the ten hours up to each anchor.
-- uses: lagged_hours
SELECT * EXCLUDE (k, cnt, distinct_cnt),
    max(cnt) FILTER (k = 0) AS c0, max(cnt) FILTER (k = 1) AS c1,
    max(cnt) FILTER (k = 2) AS c2, max(cnt) FILTER (k = 3) AS c3,
    max(cnt) FILTER (k = 4) AS c4, max(cnt) FILTER (k = 5) AS c5,
    max(cnt) FILTER (k = 6) AS c6, max(cnt) FILTER (k = 7) AS c7,
    max(cnt) FILTER (k = 8) AS c8, max(cnt) FILTER (k = 9) AS c9
FROM lagged_hours
GROUP BY ALL
