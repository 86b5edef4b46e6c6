SELECT topic, partition_no, offset_no, op, changed_at,
       (old_row ->> 'id')::BIGINT AS before_id,
       old_row ->> 'firstname' AS before_firstname,
       old_row ->> 'lastname' AS before_lastname,
       old_row ->> 'email' AS before_email,
       (new_row ->> 'id')::BIGINT AS after_id,
       new_row ->> 'firstname' AS after_firstname,
       new_row ->> 'lastname' AS after_lastname,
       new_row ->> 'email' AS after_email
FROM captured_changes
WHERE entity = 'Client'
