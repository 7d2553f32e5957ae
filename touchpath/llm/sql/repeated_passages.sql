with worded as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n_words from worded
), windows as (
    select *, case when place + 49 <= n_words then string_agg(word, ' ') over (
                  partition by doc_id order by place rows between current row and 49 following) end as run
    from placed
), judged as (
    select *, run is not null and min(doc_id) over (partition by run) < doc_id as repeats from windows
), covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 49 preceding) as removed from judged
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
