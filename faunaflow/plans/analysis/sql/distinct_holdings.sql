-- Each type that a creature held in a generation, once.
select distinct * from ({{type_history}}) where type_id is not null
