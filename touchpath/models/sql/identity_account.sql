select distinct account_id, person_id, account_name, matched_at
from {identity_person}
join crm_contacts on contact_id = person_id
join crm_accounts using (account_id)
