SELECT * EXCLUDE (received_at)
FROM {{timed_observations}}
