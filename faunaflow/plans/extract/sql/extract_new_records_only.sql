with responses as (from api_responses),
records as ({{latest_documents}})
select response_id, kind, id, name, generation_id
from ({{records_with_generation}}) anti join ({{landed_records}}) using (kind, id)
where id is not null
