SELECT _id, d, p, fr_name, fr_version, parse_status
FROM {{enriched_history}} WHERE family = 'dotnet'
