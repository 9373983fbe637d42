SELECT event_date, count(*) AS event_count,
       count(*) FILTER (json_type(doc) <> 'NULL') AS with_properties,
       count(page) AS with_page, count(duration_ms) AS with_duration_ms,
       count(referrer) AS with_referrer,
       count(doc ->> '$.duration_ms') - count(duration_ms) AS unreadable_durations
FROM described_events LEFT JOIN sound_json ON text = properties
GROUP BY ALL
