-- Age and vitals with gaps filled by column medians.
-- uses: anchor_features
SELECT anchor_id, label,
    coalesce(COLUMNS('^age$|_(mean|recent)$'), median(COLUMNS('^age$|_(mean|recent)$')) OVER ())
FROM anchor_features
