-- Episodes of the two faults that need no status.
SELECT * FROM flag_episodes WHERE anomaly_type IN ('temperature_spike', 'vibration_anomaly')
