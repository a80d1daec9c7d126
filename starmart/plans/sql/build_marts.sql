SELECT model, if(model[:3] IN ('stg', 'int'), 'view', 'table') AS stored_as,
       CASE WHEN is_blocked THEN 'skipped' WHEN failing > 0 THEN 'failed' ELSE 'passed' END
           AS status,
       if(is_blocked, NULL, failing) AS failed_checks, if(is_blocked, NULL, n) AS row_count
FROM model_states
