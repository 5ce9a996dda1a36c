WITH customers AS ${merge_changes_into_dim}
FROM ${revenue_summary}
