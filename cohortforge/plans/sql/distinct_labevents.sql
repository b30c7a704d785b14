-- Each lab event once, with every column as delivered.
SELECT DISTINCT labevent_id, subject_id, hadm_id, specimen_id, itemid, charttime, storetime, value, valuenum,
       valueuom, ref_range_lower, ref_range_upper, flag, priority, comments
FROM labevents
