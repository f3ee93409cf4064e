-- with: firm_lifetime_usage
SELECT firm_id, cnt_queries,
       CASE WHEN cnt_queries <> 0 THEN cnt_assistant_queries / cnt_queries END AS share_assistant,
       CASE WHEN cnt_queries <> 0 THEN cnt_vault_queries / cnt_queries END AS share_vault,
       CASE WHEN cnt_queries <> 0 THEN cnt_workflow_queries / cnt_queries END AS share_workflow,
       CASE WHEN cnt_queries <> 0 THEN (cnt_queries - cnt_assistant_queries - cnt_vault_queries - cnt_workflow_queries) / cnt_queries END AS share_other
FROM firm_lifetime_usage WHERE firm_id IS NOT NULL
