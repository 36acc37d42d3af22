-- uses: medallion_full_run
SELECT *, if(layer IN ('bronze', 'silver'), 1, 2) AS finished_in_run
FROM medallion_full_run
