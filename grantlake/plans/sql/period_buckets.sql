-- Awards per 30-day period counted from 2006-01-01 by start date.
SELECT bucket, CAST(DATE '2006-01-01' + bucket * 30 AS DATE) AS bucket_start,
       CAST(DATE '2006-01-01' + (bucket + 1) * 30 AS DATE) AS bucket_end, n
FROM (SELECT CAST(floor((grant_start_date - DATE '2006-01-01') / 30.0) AS INTEGER) AS bucket, count(*) AS n
      FROM awards WHERE grant_start_date IS NOT NULL GROUP BY 1)
