with records as (from ({{scanned_raw_files}}) where status = 'ok')
select file_path, id as creature_id, species,
       case when listing_count = 1 then 'matched' when listing_count > 1 then 'ambiguous'
            else 'unknown' end as outcome,
       if(listing_count = 1, generation_id, null) as generation_id
from records left join ({{species_owners}}) using (species)
where kind = 'creature'
