-- The number, size and latest change of the objects under every folder of every bucket.
WITH objects AS (
    SELECT DISTINCT bucket, s3_key, size_bytes, last_modified FROM stored_objects
), prefixes AS (
    SELECT *, left(s3_key, unnest(range(length(s3_key) + 1))) AS folder FROM objects
)
SELECT bucket, folder, count(*) AS n_objects, sum(size_bytes)::DECIMAL(38, 0) AS total_bytes,
       max(last_modified) AS last_modified
FROM prefixes
WHERE folder = '' OR ends_with(folder, '/')
GROUP BY bucket, folder
