select doc_id,
       first_value(doc_id) over (partition by content order by chars desc, doc_id) as keep_id,
       count(*) over (partition by content) as group_size,
       doc_id = keep_id as kept,
       sha256(content) as text_sha256
from (select doc_id, length(coalesce(text, '')) as chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
      from documents)
