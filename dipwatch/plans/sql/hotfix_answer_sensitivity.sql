-- Each entity's probabilities over the hotfix counts: 0, and the first count above each cut on any feature.
WITH answered AS (
    SELECT * REPLACE (map_concat(inputs, map(['hotfix_count'], [answer::DOUBLE])) AS inputs)
    FROM (
        SELECT *, unnest(list_distinct([0] || [
                   floor(cut)::BIGINT + 1
                   FOR cut IN flatten([tree.cuts FOR tree IN flatten([learner.trees FOR learner IN learners])])
                   IF cut BETWEEN 0 AND 1e18
               ])) AS answer
        FROM latest_inputs
    )
), scored AS (
    SELECT entity_id, answer, threshold, $stack_probability AS probability FROM answered
)
SELECT entity_id, min(probability) AS lowest_probability, max(probability) AS highest_probability,
       min(answer) FILTER (probability >= threshold) AS fewest_for_danger,
       min(probability) < threshold AND max(probability) >= threshold AS answer_matters
FROM scored GROUP BY entity_id, threshold
