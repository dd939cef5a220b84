with requests as (select run_id, kind, unnest(results).url as url from ({{visited_pages}})),
responses as (
    from api_responses semi join requests using (run_id, kind, url)
    qualify row_number() over (
        partition by run_id, kind, url order by fetched_at desc, response_id desc
    ) = 1
),
records as ({{latest_documents}})
select kind, file_name, position, id, name, generation_id from ({{records_in_files}})
