-- Every text file as one document, or as a failure if it is not UTF-8.
SELECT path, collection, string_split(path, '/')[-1] AS source_file,
       regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS text,
       try(decode(content)) IS NULL AS failed
FROM corpus_files
WHERE ends_with(path, '.txt')
