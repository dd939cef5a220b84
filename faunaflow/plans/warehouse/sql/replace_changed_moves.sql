with records as ({{staged_inserts}}),
decided as ({{deciding_changes}}),
wanted as (
    select d.id as creature_id, m.id as move_id
    from (select id, unnest(moves) as name from decided where change_action = 'INSERT') d
    join ({{known_members}}) m on m.kind = 'move' and m.name = d.name
),
stored as (from creature_moves where creature_id in (select id from decided))
select *, 'add' as link_change from (from wanted except from stored)
union all
select *, 'remove' from (from stored except from wanted)
