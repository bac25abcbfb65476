"""DuckDB SQL equivalents of the station queries that have exact results."""

from keytide.plans.shared_sql import READINGS

COMPLETE_READINGS = f"""(
    SELECT DISTINCT log_offset, station, temperature, measured_ms FROM {READINGS}
    WHERE status = 'valid' AND temperature IS NOT NULL AND measured_ms IS NOT NULL)"""

TEMPERATURE_ALARM_JOB = f"""
    SELECT log_offset, record_key, station, temperature, coalesce(measured_ms, 0) AS measured_ms
    FROM {READINGS} WHERE status = 'valid' AND temperature > 25"""

STREAM_STATION_HOPPING_STATS = f"""
    SELECT station, measured_ms - (measured_ms % 7200000 + 7200000) % 7200000 - hops * 7200000 AS window_start_ms,
           count(*) AS reading_count, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
           avg(temperature) AS mean_temperature, count(*) FILTER (temperature > 25) AS alarm_count
    FROM (SELECT *, unnest([0, 1, 2]) AS hops FROM {COMPLETE_READINGS})
    GROUP BY ALL"""

# A smoothed value's weight decays below 1e-38 after 400 readings, so the window is limited to 400 preceding rows.
STATION_SMOOTHING_FOLD = f"""
    SELECT log_offset, station, row_number() OVER in_order AS reading_count,
           list_reduce(list(temperature) OVER (in_order ROWS 400 PRECEDING), lambda s, t: 0.8 * s + 0.2 * t) AS smoothed
    FROM {COMPLETE_READINGS}
    WINDOW in_order AS (PARTITION BY station ORDER BY log_offset)"""

STREAM_STATION_SMOOTHING = STATION_SMOOTHING_FOLD

TEMPERATURE_ALARM_EPISODES = f"""
    SELECT station, arg_min(log_offset, place) AS first_offset, min(measured_ms) AS start_ms,
           max(measured_ms) AS end_ms, count(*) AS reading_count, max(temperature) AS peak_temperature,
           arg_max_null(next_ms, place) AS cleared_ms
    FROM (SELECT *, row_number() OVER in_time AS place, lead(measured_ms) OVER in_time AS next_ms,
                 count(*) FILTER (temperature <= 25) OVER in_time AS episode
          FROM {COMPLETE_READINGS}
          WINDOW in_time AS (PARTITION BY station ORDER BY measured_ms, log_offset))
    WHERE temperature > 25
    GROUP BY station, episode"""
