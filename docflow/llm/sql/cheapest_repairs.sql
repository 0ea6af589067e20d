-- The faults of every conversation and its cheapest repair, found row by row. A script's state is the initial of the
-- last role that it has written, and of the scripts in one state only the cheapest and first can lead to the best.
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER in_order AS place, lag(left(role, 1)) OVER in_order || left(role, 1) AS neighbours
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns})
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)
), judged AS (
    SELECT *, CASE
        WHEN NOT regexp_matches(text, '[^ \t-\r]') THEN 'blank'
        WHEN place > min(place) OVER (PARTITION BY conv_id, role, text) THEN 'duplicate'
        WHEN NOT regexp_matches(text, '[.!?][ \t-\r]*$') THEN 'truncated'
        ELSE 'none'
    END AS fault
    FROM ordered
), counted AS (
    SELECT conv_id, count(place) AS place, coalesce(max(turn)::BIGINT - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps,
           count(*) FILTER (fault = 'blank') AS blank, count(*) FILTER (fault = 'duplicate') AS duplicate,
           count(*) FILTER (fault = 'truncated') AS truncated,
           count(*) FILTER (neighbours NOT IN ('su', 'ua', 'au')) AS illegal
    FROM (SELECT DISTINCT conv_id FROM conversations)
    LEFT JOIN judged USING (conv_id)
    GROUP BY conv_id
), insertions AS (
    SELECT state, n, if(state = 'u', ['assistant:', 'user:'], ['user:', 'assistant:'])[:n] AS inserted,
           coalesce(left(inserted[-1], 1), state) AS reached, if(reached = 'u', 'assistant', 'user') AS awaited
    FROM unnest(['', 's', 'u', 'a']) AS states(state), range(3) AS counts(n)
), scripts(conv_id, place, state, best) AS (
    SELECT conv_id, 0::BIGINT, '', struct_pack(cost := 0::BIGINT, audit := '', lines := []::VARCHAR[]) FROM counted
    UNION ALL
    SELECT judged.conv_id, judged.place,
           CASE letter WHEN 'D' THEN reached WHEN 'K' THEN left(role, 1) ELSE left(awaited, 1) END,
           min(struct_pack(
               cost := best.cost + 3 * n + price + if(letter != 'D' AND fault = 'truncated', 3, 0),
               audit := best.audit || repeat('I', n) || letter,
               lines := best.lines || inserted || if(letter = 'D', [], [if(letter = 'K', role, awaited) || ':' || text])
           ))
    FROM scripts
    JOIN judged ON judged.conv_id = scripts.conv_id AND judged.place = scripts.place + 1
    JOIN insertions USING (state), (VALUES ('D', 4), ('K', 0), ('R', 3)) AS edits(letter, price)
    WHERE letter = 'D' OR fault IN ('none', 'truncated')
        AND (letter = 'R' OR left(role, 1) = left(awaited, 1) OR reached = '' AND left(role, 1) = 's')
    GROUP BY 1, 2, 3
), repairs AS (
    SELECT conv_id, place, min(struct_pack(
        cost := best.cost + 3 * n, audit := best.audit || repeat('I', n), lines := best.lines || inserted
    )) AS repair
    FROM scripts JOIN insertions USING (state)
    WHERE reached IN ('', 'a')
    GROUP BY ALL
)
SELECT counted.* EXCLUDE (place), repair.cost, repair.audit,
       sha256(coalesce(array_to_string(repair.lines, chr(10)), '')) AS repaired_sha256
FROM counted JOIN repairs USING (conv_id, place)
