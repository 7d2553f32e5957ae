with payloads as (
    select page_id, coalesce(html, '') as payload, unhex(sha1(payload))::bit::varchar as bits,
           nullif(max(page_id) over (partition by payload), page_id) as refers_to
    from pages
)
select page_id, strlen(payload) as payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, i, 5))::int + 1, 1)
                        for i in range(1, 160, 5)], '') as payload_digest,
       if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from payloads
