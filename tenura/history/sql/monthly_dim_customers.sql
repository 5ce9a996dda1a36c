WITH accounts AS ${monthly_accounts}
FROM ${derived_accounts}
