with worded as (
    select is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select false as is_item, doc_id as id, text from documents
          union all select true, item_id, text from benchmark)
), passages as (
    select id as item_id, least(len(words), 13) as width,
           unnest([array_to_string(words[i:i + 12], ' ') for i in range(1, greatest(len(words) - 11, 2))]) as run
    from worded where is_item and len(words) > 0
), windows as (
    select id as doc_id, unnest(range(1, len(words) - width + 2)) as start,
           unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as run
    from (select id, words, unnest((select list(distinct width) from passages)) as width from worded where not is_item)
), hits as (
    select doc_id, count(distinct place) as n_hit, list_sort(list(distinct item_id::varchar)) as items
    from (select doc_id, item_id, unnest(range(start, start + width)) as place from windows join passages using (run))
    group by doc_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(items), 0) as n_items,
       sha256(coalesce(array_to_string(items, ','), '')) as items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) as contaminated
from worded left join hits on id = doc_id
where not is_item
