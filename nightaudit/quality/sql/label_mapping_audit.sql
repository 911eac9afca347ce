WITH cells (column_name, raw_value, clean_value) AS (
    SELECT unnest(['booking_channel', 'market_segment', 'booking_status']),
           unnest([raw.booking_channel, raw.market_segment, raw.booking_status]),
           unnest([booking_channel, market_segment, booking_status])
    FROM judged_booking_rows
    WHERE scope = 'table'
)
SELECT *,
       if(column_name = 'booking_channel', clean_value = 'Other',
          lower(trim(raw_value, ' ')) IS DISTINCT FROM lower(clean_value)) AS defaulted,
       count(*) AS row_count
FROM cells
GROUP BY ALL
