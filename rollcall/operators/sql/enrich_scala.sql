SELECT _id, d, p, lver_java, lver_scala, parse_status
FROM {{enriched_history}} WHERE family = 'scala'
