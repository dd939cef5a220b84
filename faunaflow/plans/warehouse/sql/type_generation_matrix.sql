select type_name,
       count(*) filter (generation_id = 1) as generation_i,
       count(*) filter (generation_id = 2) as generation_ii,
       count(*) filter (generation_id = 3) as generation_iii,
       count(*) filter (generation_id = 4) as generation_iv,
       count(*) filter (generation_id = 5) as generation_v,
       count(*) filter (generation_id = 6) as generation_vi,
       count(*) filter (generation_id = 7) as generation_vii,
       count(*) filter (generation_id = 8) as generation_viii
from ({{labelled_type_history}})
group by type_name
order by type_name nulls last
