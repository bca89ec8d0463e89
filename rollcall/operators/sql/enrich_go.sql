SELECT _id, d, p, lver, parse_status FROM {{enriched_history}} WHERE family = 'go'
