-- uses: topic_ticks
SELECT * FROM topic_ticks WHERE received_at <= event_time + INTERVAL 10 SECOND
