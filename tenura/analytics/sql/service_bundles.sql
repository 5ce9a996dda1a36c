WITH RECURSIVE holdings AS ${service_holdings}, singles AS (
    SELECT service, count(*) / (SELECT count(*) FROM holdings) AS support
    FROM (SELECT unnest(held) AS service FROM holdings)
    GROUP BY service
), bundles (members, if_independent) AS (
    SELECT [service], support FROM singles
    UNION ALL
    SELECT members || [service], if_independent * support FROM bundles JOIN singles ON service > members[-1]
)
SELECT
    array_to_string(members, '+') AS bundle,
    CAST(len(members) AS INT) AS bundle_size,
    count(*) AS customers,
    count(*) FILTER (has_churned) AS churned_customers,
    count(*) / (SELECT count(*) FROM holdings) AS support,
    count(*) / (SELECT count(*) FROM holdings) / if_independent AS lift,
    churned_customers / customers AS churn_rate
FROM bundles JOIN holdings ON list_has_all(held, members)
GROUP BY members, if_independent
HAVING 100 * count(*) >= (SELECT count(*) FROM holdings)
