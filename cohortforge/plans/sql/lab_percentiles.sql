-- Percentiles of every lab item's numeric results.
SELECT itemid, quantile_cont(valuenum, 0.01) AS p01, quantile_cont(valuenum, 0.25) AS p25, quantile_cont(valuenum, 0.5) AS median,
       quantile_cont(valuenum, 0.75) AS p75, quantile_cont(valuenum, 0.99) AS p99
FROM (SELECT DISTINCT labevent_id, itemid, valuenum FROM labevents WHERE valuenum IS NOT NULL)
GROUP BY itemid
