-- Without the time of the build.
WITH accounts AS (FROM subscribers)
FROM ${derived_accounts}
