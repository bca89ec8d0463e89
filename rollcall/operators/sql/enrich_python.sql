SELECT _id, d, p, lver, fr, parse_status FROM {{enriched_history}} WHERE family = 'python'
