WITH base AS (FROM ${service_holdings} WHERE NOT has_churned AND 'internet_service' IN held),
held_by_peers AS (
    SELECT own.held, unnest(peer.held) AS service
    FROM (SELECT DISTINCT held FROM base) AS own JOIN base AS peer ON list_has_all(peer.held, own.held)
), counted AS (
    SELECT held, service, count(*) AS holders, max(count(*)) OVER (PARTITION BY held) AS peers
    FROM held_by_peers
    GROUP BY held, service
), offers AS (
    FROM counted
    WHERE service NOT IN held AND service NOT IN ('phone_service', 'multiple_lines')
    QUALIFY row_number() OVER (PARTITION BY held ORDER BY holders DESC, service) = 1
)
SELECT customer_id, service AS offered_service, peers, holders AS peers_with_service FROM base JOIN offers USING (held)
