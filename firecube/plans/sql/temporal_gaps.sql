-- Largest gap between consecutive distinct timestamps of each cleaned source.
SELECT source, n_timestamps, max_gap_seconds, gap_start, gap_end FROM (
  SELECT 'fire_detections' AS source, 0 AS ord,
         (SELECT count(DISTINCT data_hora) FROM clean_fires) AS n_timestamps, g.*
  FROM (SELECT max_gap_seconds, gap_start, gap_end FROM (
          SELECT date_diff('second', ts, nxt) AS max_gap_seconds, ts AS gap_start, nxt AS gap_end
          FROM (SELECT ts, lead(ts) OVER (ORDER BY ts) AS nxt
                FROM (SELECT DISTINCT data_hora AS ts FROM clean_fires WHERE data_hora IS NOT NULL)))
        WHERE gap_end IS NOT NULL ORDER BY max_gap_seconds DESC, gap_start LIMIT 1) g
        RIGHT JOIN (SELECT 1) one ON true
  UNION ALL
  SELECT 'weather_readings', 1, (SELECT count(DISTINCT data_hora) FROM clean_weather), g.*
  FROM (SELECT max_gap_seconds, gap_start, gap_end FROM (
          SELECT date_diff('second', ts, nxt) AS max_gap_seconds, ts AS gap_start, nxt AS gap_end
          FROM (SELECT ts, lead(ts) OVER (ORDER BY ts) AS nxt
                FROM (SELECT DISTINCT data_hora AS ts FROM clean_weather WHERE data_hora IS NOT NULL)))
        WHERE gap_end IS NOT NULL ORDER BY max_gap_seconds DESC, gap_start LIMIT 1) g
        RIGHT JOIN (SELECT 1) one ON true)
ORDER BY ord
