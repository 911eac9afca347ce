SELECT reason, count(*) AS rejected_count FROM past_rejects GROUP BY reason
