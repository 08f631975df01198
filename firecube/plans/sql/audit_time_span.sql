-- First and last timestamp of the date dimension and the whole days between.
SELECT 'dim_data' AS table_name, 'date_time_iso' AS column_name, min(date_time_iso) AS first_ts,
       max(date_time_iso) AS last_ts,
       CAST(floor(date_diff('microsecond', min(date_time_iso), max(date_time_iso)) / 86400000000.0) AS BIGINT) AS span_days,
       coalesce(floor(date_diff('microsecond', min(date_time_iso), max(date_time_iso)) / 86400000000.0) BETWEEN 365 AND 10950, false) AS passed
FROM dim_data
