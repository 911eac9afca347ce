SELECT period,
       coalesce(paid, 0)::DECIMAL(28, 2) AS paid,
       coalesce(refunded, 0)::DECIMAL(28, 2) AS refunded,
       coalesce(failed, 0)::DECIMAL(28, 2) AS failed,
       (coalesce(paid, 0) - coalesce(refunded, 0))::DECIMAL(28, 2) AS net_cash,
       coalesce(total_revenue, 0)::DECIMAL(28, 2) AS reported_revenue
FROM (
    SELECT coalesce(strftime(payment_date, '%Y-%m'), 'undated') AS period,
           sum(paid_amount) FILTER (payment_status = 'Paid') AS paid,
           sum(paid_amount) FILTER (payment_status = 'Refunded') AS refunded,
           sum(paid_amount) FILTER (payment_status = 'Failed') AS failed
    FROM silver_payments
    GROUP BY period
)
FULL JOIN (SELECT strftime(month, '%Y-%m') AS period, total_revenue FROM gold_monthly_revenue) USING (period)
