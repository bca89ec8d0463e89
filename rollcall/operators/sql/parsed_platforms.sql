-- The enclosing query's "unparsed" rows, which have a family and a platform p, with what is in p.
SELECT * EXCLUDE (rule, parse_status),
       CASE rule
           WHEN 'python' THEN replace(
               regexp_replace(split(p, '|')[1], '\.(final|candidate)\.\p{Nd}', '', 'g'), ' ', '')
           WHEN 'node' THEN split(replace(p, 'Node.js v', ''), ',')[1]
           WHEN 'go' THEN replace(p, 'go', '')
           WHEN 'java' THEN split(p, '/')[3]
           WHEN 'ruby' THEN split(p, ',')[if(contains(p, 'mongoid'), 2, 1)]
           WHEN 'perl' THEN replace(split(p, ' ')[2], 'v', '')
       END AS lver,
       CASE rule WHEN 'scala' THEN split(replace(p, '|', '/'), '/')[3] END AS lver_java,
       CASE rule WHEN 'scala' THEN split(replace(p, '|', '/'), '/')[5] END AS lver_scala,
       CASE WHEN rule = 'python' THEN replace(split(p, '|')[2], ' ', '')
            WHEN rule = 'ruby' AND contains(p, 'mongoid') THEN split(p, ',')[1] END AS fr,
       CASE rule WHEN 'dotnet' THEN left(regexp_extract(p, '[^\n]?([a-zA-Z]+ )+'), -1)
       END AS fr_name,
       CASE rule WHEN 'dotnet' THEN split(regexp_replace(p, '[^\n]?([a-zA-Z]+ )+', '', 'g'), ' ')[1]
       END AS fr_version,
       parse_status
FROM (
    SELECT *,
           CASE WHEN p IS NULL THEN 'no_platform'
                WHEN coalesce(family, 'none') = 'none' THEN 'no_rule'
                WHEN family = 'java' AND len(split(p, '/')) < 3
                  OR family = 'scala' AND len(split(replace(p, '|', '/'), '/')) < 5
                  OR family = 'ruby' AND contains(p, 'mongoid') AND NOT contains(p, ',')
                  OR family = 'perl' AND NOT contains(p, ' ')
                  OR family = 'dotnet' AND NOT regexp_matches(p, '[a-zA-Z] ') THEN 'error'
                ELSE 'parsed' END AS parse_status,
           if(parse_status = 'parsed', family, NULL) AS rule
    FROM unparsed
)
