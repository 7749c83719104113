-- Each entity's newest features as the current bundle sees them, beside that bundle.
WITH answered AS (
    SELECT l.* REPLACE (
               if(list_contains(features, 'hotfix_count'), coalesce(answer, hotfix_count), hotfix_count) AS hotfix_count
           ), b.*
    FROM latest_row l JOIN clean_entities USING (entity_id) JOIN model_bundles b ON bundle_name = 'current'
)
SELECT *, $master_inputs FROM answered
