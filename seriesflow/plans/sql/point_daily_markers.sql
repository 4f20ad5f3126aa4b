SELECT point_id, date_value, count(*) AS n_records, max(loaded_at) AS new_records FROM trend_log GROUP BY ALL
