from ({{labelled_type_history}})
where creature_id in (1, 35, 468, 10008, 10012)
order by creature_id, generation_id desc, type_name nulls last
