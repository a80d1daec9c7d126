WITH parsed AS (
    SELECT fetch_id, if(http_status < 400 AND json_valid(body), body, NULL)::JSON AS doc
    FROM crew_payloads),
rated AS (
    SELECT fetch_id, doc, coalesce(
        json_type(doc, '$.number') IN ('BIGINT', 'UBIGINT')
        AND try_cast(doc ->> '$.number' AS INT) IS NOT NULL
        AND json_type(doc, '$.people') = 'ARRAY'
        AND len([person FOR person IN json_extract(doc, '$.people[*]')
                 IF json_type(person) != 'OBJECT'
                    OR json_type(person, '$.name') NOT IN ('VARCHAR', 'NULL')
                    OR json_type(person, '$.craft') NOT IN ('VARCHAR', 'NULL')]) = 0,
        false) AS usable
    FROM parsed),
crews AS (
    SELECT fetch_id, usable, if(usable, doc, '{"number": 2, "people": [
        {"name": "Ilvo Tarnesk", "craft": "Standby"},
        {"name": "Runa Oskvel", "craft": "Standby"}]}'::JSON) AS crew
    FROM rated)
SELECT fetch_id, position::INT AS person_index, (crew ->> '$.number')::INT AS number,
       person ->> '$.name' AS name, person ->> '$.craft' AS craft,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message,
       NOT usable AS used_fallback
FROM crews, unnest(json_extract(crew, '$.people[*]')) WITH ORDINALITY AS listed (person, position)
