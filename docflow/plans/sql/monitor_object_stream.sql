-- What became of the notifications of each channel and UTC hour, once all have arrived.
WITH invocations AS (
    SELECT invocation_id, channel, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
           coalesce(try(json_extract(payload, '$.Records[*]')), []) AS messages
    FROM notifications
), events AS (
    SELECT invocation_id,
           CASE channel WHEN 'queue' THEN message -> '$.body' WHEN 'topic' THEN message -> '$.Sns.Message' END AS field,
           field ->> '$' AS text
    FROM (SELECT *, unnest(messages) AS message FROM invocations)
    WHERE json_type(field) = 'VARCHAR'
), records AS (
    SELECT invocation_id, unnest(try(json_extract(text, '$.Records[*]'))) AS record
    FROM events
    WHERE try(json_extract_string(text, '$.Event')) IS DISTINCT FROM 's3:TestEvent'
), named AS (
    SELECT invocation_id, record ->> '$.eventName' AS event_name, record ->> '$.s3.bucket.name' AS bucket,
           replace(record ->> '$.s3.object.key', '+', ' ') AS raw_key,
           coalesce(try(url_decode(raw_key)), raw_key) AS s3_key
    FROM records
    WHERE json_type(record, '$.s3.bucket.name') = 'VARCHAR' AND json_type(record, '$.s3.object.key') = 'VARCHAR'
), fates AS (
    SELECT invocation_id, count(*) AS n_records,
           count(*) FILTER (starts_with(event_name, 'ObjectCreated:') AND starts_with(s3_key, 'uploads/')) AS n_kept,
           count(size_bytes) FILTER (starts_with(event_name, 'ObjectCreated:') AND starts_with(s3_key, 'uploads/'))
               AS n_written
    FROM named
    LEFT JOIN stored_objects USING (bucket, s3_key)
    WHERE bucket != '' AND raw_key != ''
    GROUP BY invocation_id
)
SELECT channel, hour_start, count(*) AS n_invocations, sum(len(messages))::BIGINT AS n_messages,
       coalesce(sum(fates.n_records), 0)::BIGINT AS n_records,
       coalesce(sum(fates.n_records - n_kept), 0)::BIGINT AS n_filtered,
       coalesce(sum(n_kept - fates.n_written), 0)::BIGINT AS n_missing,
       coalesce(sum(fates.n_written), 0)::BIGINT AS n_written
FROM invocations
LEFT JOIN fates USING (invocation_id)
GROUP BY channel, hour_start
