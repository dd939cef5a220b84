with records as (from ({{scanned_raw_files}}) where status = 'ok')
select species, listing_count, generation_ids from ({{species_owners}}) where listing_count > 1
