SELECT make_date(year, month, day) AS delivery_day, sum(n) AS row_count, count(*) AS distinct_row_count,
       sum(n) - count(*) AS duplicate_count
FROM (SELECT user_id, cell_id, "timestamp", date, event_type, year, month, day, count(*) AS n
      FROM raw_events GROUP BY ALL)
GROUP BY 1
