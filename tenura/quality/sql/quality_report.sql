FROM ${staging_checks} UNION ALL FROM ${enriched_checks} UNION ALL FROM ${mart_checks}
