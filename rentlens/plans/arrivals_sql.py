"""DuckDB statement of how late observations arrive, used to test the job."""

COLLECT_LATENESS = """
WITH seen AS (SELECT run_id, group_id, seq, min(observed_at) AS seen FROM observations GROUP BY ALL),
arrived AS (SELECT run_id, group_id, seq, min(arrived_at) AS arrival FROM deliveries GROUP BY ALL),
delays AS (SELECT run_id, group_id, arrival, epoch_us(arrival) - epoch_us(seen) AS delay,
                epoch_us(arrival) - epoch_us(lag(arrival) OVER (PARTITION BY run_id, group_id ORDER BY arrival)) AS pause
         FROM seen JOIN arrived USING (run_id, group_id, seq)),
feeds AS (SELECT run_id, group_id, count(*) AS observations, max(delay) / 1e6 AS max_delay_s,
                 coalesce(max(pause), 0) / 1e6 AS max_pause_s, max(arrival) AS complete_at
          FROM delays GROUP BY run_id, group_id)
SELECT * FROM feeds
UNION ALL
SELECT NULL, NULL, coalesce(sum(observations), 0)::BIGINT, max(max_delay_s), max(max_pause_s), max(complete_at) FROM feeds"""
