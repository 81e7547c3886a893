-- Heart rate filled from age and breathing rate, with the normal equations solved by hand.
-- uses: anchor_features
WITH usable AS (
    SELECT anchor_id, age AS a, rr_mean AS b, hr_mean AS y
    FROM anchor_features WHERE age IS NOT NULL AND rr_mean IS NOT NULL
), fit AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y, var_pop(a) AS aa, var_pop(b) AS bb,
        covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb,
        if(aa * bb - ab * ab > 1e-12 * aa * bb, aa * bb - ab * ab, NULL) AS determinant,
        (bb * ay - ab * yb) / determinant AS slope_a,
        (aa * yb - ab * ay) / determinant AS slope_b,
        (slope_a * ay + slope_b * yb) / nullif(var_pop(y), 0) AS r_squared
    FROM usable WHERE y IS NOT NULL
)
SELECT anchor_id,
    coalesce(y, mean_y + slope_a * (a - mean_a) + slope_b * (b - mean_b)) AS hr_mean,
    y IS NULL AND determinant IS NOT NULL AS was_filled,
    r_squared
FROM usable, fit
