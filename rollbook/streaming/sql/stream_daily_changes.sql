SELECT school_number, make_timestamp(epoch_us(changed_at))::DATE AS change_date,
       count(*) FILTER (change_kind = 'add') AS add_count,
       count(*) FILTER (change_kind = 'drop') AS drop_count,
       count(*) FILTER (coalesce(change_kind, '') NOT IN ('add', 'drop')) AS other_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_count
FROM (SELECT DISTINCT * FROM lesson_changes)
GROUP BY ALL
