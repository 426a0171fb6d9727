SELECT * FROM $kill_features
WHERE match_id IN (
    SELECT match_id FROM demo_headers
    WHERE ends_with(path, '.dem')
    QUALIFY row_number() OVER (
        PARTITION BY regexp_extract(path, '[^/\\]*\z') ORDER BY arrived_at DESC, match_id DESC) = 1)
