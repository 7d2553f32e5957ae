select distinct contacts.contact_id as person_id, anon_id, contacts.email, timestamp '2024-05-06' as matched_at
from {identity_anon}
join visitor_emails as given using (user_pseudo_id)
join crm_contacts as contacts on lower(trim(given.email, ' ')) = lower(trim(contacts.email, ' '))
where trim(given.email, ' ') != ''
