-- Every document with its white space normalised and its non-ASCII text dropped.
SELECT doc_id,
       trim(regexp_replace(regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), '[^\x00-\x7f]+', ' ', 'g'))
           AS clean_text
FROM documents
