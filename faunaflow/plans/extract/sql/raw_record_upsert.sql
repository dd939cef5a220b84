with responses as (from api_responses)
select kind, file_path as file_name, response_id, write_count,
       case kind
           when 'creature' then to_json(struct_pack(
               id, name, types, moves, stats, species, generation := null, past_types
           ))
           when 'generation' then to_json(struct_pack(id, name, species := members))
           else to_json(struct_pack(id, name))
       end::varchar as record
from ({{latest_documents}})
