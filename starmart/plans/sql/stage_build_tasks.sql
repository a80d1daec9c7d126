SELECT model || '.run' AS task, 'OPS_417' AS namespace,
       if(is_blocked, 'upstream_failed', 'success') AS state,
       if(is_blocked, NULL, n) AS row_count, NULL::BIGINT AS failures
FROM model_states
UNION ALL
SELECT model || '.test', 'OPS_417',
       CASE WHEN is_blocked THEN 'upstream_failed' WHEN failing > 0 THEN 'failed'
           ELSE 'success' END,
       NULL, if(is_blocked, NULL, violations)
FROM model_states WHERE violations IS NOT NULL
