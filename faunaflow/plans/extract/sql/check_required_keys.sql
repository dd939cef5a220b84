with responses as (from api_responses)
select text_id as response_id, key_path, problem, count(*) as occurrences
from ({{document_problems}}) group by all
