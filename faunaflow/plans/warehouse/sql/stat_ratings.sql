-- The sum of each creature's stat values.
select creature_id, sum(stat_value)::bigint as stat_rating from ({{stat_values}}) group by all
