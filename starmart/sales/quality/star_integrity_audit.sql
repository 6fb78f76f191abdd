WITH members(subject, member_key, id) AS (
    SELECT 'branch', dim_branch_key, branch_id FROM stored_branches
    UNION ALL SELECT 'dealer', dim_dealer_key, dealer_id FROM stored_dealers
    UNION ALL SELECT 'model', dim_mod_key, model_id FROM stored_models
    UNION ALL SELECT 'date', dim_date_key, date_id FROM stored_dates
),
links(subject, member_key) AS (
    SELECT 'branch', dim_branch_key FROM stored_facts
    UNION ALL SELECT 'dealer', dim_dealer_key FROM stored_facts
    UNION ALL SELECT 'model', dim_mod_key FROM stored_facts
    UNION ALL SELECT 'date', dim_date_key FROM stored_facts
),
found(subject, check_name) AS (
    SELECT subject, 'null_ids' FROM members WHERE id IS NULL
    UNION ALL
    SELECT subject, 'repeated_ids' FROM members WHERE id IS NOT NULL
    GROUP BY subject, id HAVING count(*) > 1
    UNION ALL
    SELECT subject, 'unused_members' FROM members ANTI JOIN links USING (subject, member_key)
    UNION ALL
    SELECT subject, if(member_key IS NULL, 'null_keys', 'orphan_facts')
    FROM links ANTI JOIN members USING (subject, member_key)
    UNION ALL
    SELECT 'fact', 'repeated_keys' FROM stored_facts
    GROUP BY dim_branch_key, dim_dealer_key, dim_mod_key, dim_date_key HAVING count(*) > 1
),
checks(subject, check_name) AS (
    SELECT subject,
           unnest(['null_ids', 'repeated_ids', 'unused_members', 'null_keys', 'orphan_facts'])
    FROM (SELECT unnest(['branch', 'dealer', 'model', 'date']) AS subject)
    UNION ALL SELECT 'fact', 'repeated_keys'
)
SELECT subject, check_name, count(found.subject) AS findings
FROM checks LEFT JOIN found USING (subject, check_name)
GROUP BY ALL
