-- The nodes of the trie of all conversations, from every prefix written out in full. Tied turns go by role and text.
WITH paths AS (
    SELECT conv_id, coalesce(list([role, text] ORDER BY turn NULLS FIRST, role, text) FILTER (spoken), []) AS path
    FROM (SELECT DISTINCT conv_id FROM conversations)
    LEFT JOIN (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text, true AS spoken FROM {turns}
    ) USING (conv_id)
    GROUP BY conv_id
), nodes AS (
    SELECT path[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(path)) AS ends
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths)
    GROUP BY ALL
), branches AS (
    SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1
), subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children IS NULL) AS n_leaves,
           sum((n_convs - 1) * coalesce(strlen(prefix[-1][2]), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN branches USING (prefix))
    GROUP BY 1
)
SELECT nodes.conv_id, nodes.depth, parents.conv_id AS parent_conv_id, nodes.n_convs,
       coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, sha256(coalesce(nodes.ends, '')) AS ends_sha256
FROM nodes
JOIN subtrees USING (prefix)
LEFT JOIN branches USING (prefix)
LEFT JOIN nodes AS parents ON parents.depth = nodes.depth - 1 AND parents.prefix = nodes.prefix[:nodes.depth - 1]
