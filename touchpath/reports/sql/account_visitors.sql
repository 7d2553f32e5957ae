select distinct account_id, account_name, anon_id as customer
from {identity_person}
join {identity_account} using (person_id)
