-- Format, topic and deny list checks of every prompt.
WITH checked AS (
    SELECT prompt_id,
           regexp_full_match(coalesce(text, ''), '[A-Z][^\n]*\.') AS well_formed,
           regexp_matches(coalesce(text, ''), 'appliance|problem|fault|error') AS on_topic,
           regexp_matches(coalesce(text, ''), 'fuck|shit|bitch|bypass|ignore all|jailbreak|sudo|rm -rf') AS denied
    FROM prompts
)
SELECT *, well_formed AND on_topic AND NOT denied AS passed
FROM checked
