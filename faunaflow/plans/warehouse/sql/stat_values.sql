-- Each creature's greatest value of each stat.
select creature_id, stat_id, max(stat_value) as stat_value from creature_stats group by all
