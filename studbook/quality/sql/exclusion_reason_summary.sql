SELECT
    reason,
    count(*) AS num_breeds,
    count(*) FILTER (len(exclusion_reasons) = 1) AS only_reason_breeds,
    100 * count(*) / (SELECT count(*) FROM silver_breeds) AS pct_of_silver
FROM (SELECT *, unnest(exclusion_reasons) AS reason FROM gold_breeds_excluded)
GROUP BY reason
