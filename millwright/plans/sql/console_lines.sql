-- Log lines, each once, without outer spaces.
SELECT DISTINCT log_id, make_timestamp(epoch_us(logged_at)) AS logged_at, trim(message, ' ') AS line
FROM console_logs
