-- The successful responses with their body as JSON, null if it is invalid.
select *, try_cast(body as json) as doc from responses where http_status < 400
