SELECT * FROM {{build_mart}} WHERE funding_year = {{latest_year}}
