select model, column_name, unnest(tests) as test
from (
    values
        ('identity_anon', 'anon_id', ['unique', 'not_null']),
        ('identity_anon', 'user_pseudo_id', ['unique', 'not_null']),
        ('activity_session_started', 'activity_id', ['unique', 'not_null']),
        ('activity_session_started', 'ts', ['not_null']),
        ('activity_form_submitted', 'activity_id', ['unique', 'not_null']),
        ('activity_form_submitted', 'ts', ['not_null']),
        ('activity_stream', 'activity_id', ['unique', 'not_null']),
        ('activity_stream', 'ts', ['not_null']),
        ('activity_stream', 'activity', ['not_null', 'accepted_values']),
        ('attribution_first_touch', 'conversion_id', ['unique', 'not_null']),
        ('attribution_last_touch', 'conversion_id', ['unique', 'not_null']),
        ('attribution_linear', 'conversion_id', ['not_null']),
        ('attribution_position_based', 'conversion_id', ['not_null']),
        ('analytics_user', 'anon_id', ['unique', 'not_null'])
) as declared(model, column_name, tests)
